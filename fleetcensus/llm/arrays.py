"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Turn the lengths of consecutive runs into their starts, followed by the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give each element of runs with these lengths its run and its position in that run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - np.repeat(counts_to_bounds(counts)[:-1], counts)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return where each run of equal values starts, followed by the array's length."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integers or flags between consecutive bounds; an empty run gives 0."""
    return np.diff(counts_to_bounds(values)[bounds])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Cut values into an Arrow list for each pair of consecutive bounds."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def list_bounds(column: pa.ListArray) -> np.ndarray:
    """Return the bounds of a column's lists within its flattened values."""
    offsets = column.offsets.to_numpy()
    return offsets - offsets[0]


def slice_by_cost(
    batch: pa.RecordBatch, costs: np.ndarray, budget: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows into slices that each cost at most ``budget`` plus one row."""
    for first, last in pairwise(run_bounds(counts_to_bounds(costs)[:-1] // budget)):
        yield batch.slice(first, last - first)


def slice_by_rows(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most so many rows."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
