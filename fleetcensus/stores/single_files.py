"""Executor-side Arrow I/O for small tables, stored as one Parquet file per folder."""

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

FILE_NAME = "part-single.parquet"

_BATCH_BYTES = 256 * 1024

Batches = Iterator[pa.RecordBatch]


def inspect(batches: Batches, root: str) -> Batches:
    """Add a ``holds`` column with each ``path``'s layout: ``nothing``, ``single`` or ``parts``."""
    for batch in batches:
        layouts = [
            _detect_layout(f"{root}/{path}") for path in batch["path"].to_pylist()
        ]
        yield batch.append_column("holds", pa.array(layouts, pa.string()))


def write(batches: Batches, root: str) -> Batches:
    """Write one file per ``path`` and yield the paths. Input must be sorted by ``path``.

    A table may start with a header row that only carries ``names``. Files are renamed into place
    atomically, so readers see either the old or the new table and task retries are idempotent.
    The write is skipped if the existing file is byte-identical.
    """
    written_paths = []
    temp_name = f".{uuid.uuid4().hex}.tmp"
    for path, group in groupby(_split_batches_by_path(batches), itemgetter(0)):
        chunks = map(itemgetter(1), group)
        first_chunk = next(chunks)
        folder = f"{root}/{path}"
        names = json.loads(first_chunk["names"][0].as_py() or "null")
        first_table = _to_storage_table(first_chunk, names)
        sink = pa.BufferOutputStream()
        with pq.ParquetWriter(sink, first_table.schema, store_schema=False) as writer:
            for table in chain(
                [first_table], (_to_storage_table(chunk, names) for chunk in chunks)
            ):
                if table.num_rows:
                    writer.write_table(table)
        _write_atomically(sink.getvalue(), folder, temp_name)
        written_paths.append(path)
    yield pa.record_batch({"path": pa.array(written_paths, pa.string())})


def read(batches: Batches, root: str, as_fields: bool) -> Batches:
    """Expand each input row into the rows of the file at its ``path``, keeping the input columns.

    If ``as_fields`` is set, the file's columns are packed into a single ``fields`` array.
    """
    for batch in batches:
        tables, start, buffered_bytes = [], 0, 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            with pa.OSFile(f"{root}/{path}/{FILE_NAME}") as file:
                table = pq.ParquetFile(file, pre_buffer=False).read(use_threads=False)
            tables.append(_pack_fields(table) if as_fields else table)
            buffered_bytes += table.get_total_buffer_size()
            if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                metadata = batch.take(
                    np.repeat(np.arange(start, end), list(map(len, tables)))
                )
                data = pa.concat_tables(tables).combine_chunks()
                names = metadata.column_names + data.column_names
                yield from pa.table(
                    metadata.columns + data.columns, names=names
                ).to_batches()
                tables, start, buffered_bytes = [], end, 0


def _write_atomically(content: pa.Buffer, folder: str, temp_name: str) -> None:
    try:
        os.makedirs(folder)
    except FileExistsError:
        with suppress(FileNotFoundError), open(f"{folder}/{FILE_NAME}", "rb") as file:
            if content.equals(pa.py_buffer(file.read(content.size + 1))):
                return
    with pa.OSFile(f"{folder}/{temp_name}", "wb") as file:
        file.write(content)
    os.replace(f"{folder}/{temp_name}", f"{folder}/{FILE_NAME}")


def _detect_layout(folder: str) -> str:
    try:
        names = [name for name in os.listdir(folder) if not name.startswith((".", "_"))]
    except FileNotFoundError:
        return "nothing"
    return "single" if names == [FILE_NAME] else "parts" if names else "nothing"


def _split_batches_by_path(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs, start = pc.run_end_encode(batch["path"]), 0
        for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield path, batch.slice(start, end - start)
            start = end


def _to_storage_table(batch: pa.RecordBatch, names: list[str] | None) -> pa.Table:
    """Drop the header row and the ``path`` and ``names`` columns; unpack ``fields`` into columns."""
    data = batch.slice(batch.num_rows - batch["names"].null_count)
    columns = data.columns[2:]
    input_names = data.schema.names[2:]
    if input_names == ["fields"]:
        values = columns[0].flatten()
        columns = [
            values.take(np.arange(i, len(values), len(names)))
            for i in range(len(names))
        ]
    return pa.Table.from_arrays(columns, names or input_names)


def _pack_fields(table: pa.Table) -> pa.Table:
    num_rows, num_cols = table.shape
    values = pa.concat_arrays([column.combine_chunks() for column in table.columns])
    row_major = values.take(
        np.arange(num_rows * num_cols).reshape(num_cols, num_rows).T.ravel()
    )
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.Table.from_arrays(
        [pa.ListArray.from_arrays(offsets, row_major)], ["fields"]
    )
