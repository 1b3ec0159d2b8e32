from collections import defaultdict

import numpy as np
import pytest

from fleetcensus.llm import queries
from fleetcensus.llm.neighbours import TreeIndex
from tests.llm.support import create_embeddings_df, make_invalid_embeddings
from tests.support import load


def brute_force_neighbours(rows, k):
    ids = np.array([key for key, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    neighbours = {}
    for query_id, query in zip(ids.tolist(), vectors):
        if query_id % 20 == 0:
            scores = np.cumsum(vectors * query, axis=1)[:, -1]
            order = [
                i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
            ]
            neighbours[query_id] = [(ids[i], scores[i]) for i in order[:k]]
    return neighbours


def collect_neighbours(df):
    neighbours = defaultdict(list)
    for row in sorted(df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(neighbours[row.query_id])
    for top_k in neighbours.values():
        assert top_k == sorted(top_k, key=lambda pair: (-pair[1], pair[0]))
    return neighbours


def recall(actual, expected):
    assert {key: len(top_k) for key, top_k in actual.items()} == {
        k: len(v) for k, v in expected.items()
    }
    return np.mean(
        [
            len(set(actual[key]) & set(top_k)) / len(top_k)
            for key, top_k in expected.items()
        ]
    )


def search(spark, rows, k=20, leaf_size=20, **settings):
    df = create_embeddings_df(spark, rows)
    index = TreeIndex.build(df, branching=6, leaf_size=leaf_size, sample_size=2000)
    return index, index.search(df.filter("vec_id % 20 = 0"), k, **settings)


@pytest.mark.parametrize(("spread", "most_visits"), [(0.15, 0.15), (30.0, 0.8)])
def test_leaf_visits_increase_until_target_recall_is_reached(
    spark, monkeypatch, spread, most_visits
):
    monkeypatch.setattr("fleetcensus.llm.neighbours.MAX_CELL_ROWS", 200)
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((50, 24))[rng.integers(50, size=5000)]
    rows = list(enumerate(centres + spread * rng.standard_normal(centres.shape)))
    index, result = search(
        spark, rows + make_invalid_embeddings(24), calibration_size=100
    )
    assert index.rows.count() == 5000
    assert recall(collect_neighbours(result), brute_force_neighbours(rows, 20)) >= 0.9
    assert result.first().leaf_visits <= most_visits * len(index.leaf_sizes)


def test_hot_vector_is_split_across_cells_and_ties_break_by_smallest_id(
    spark, monkeypatch
):
    monkeypatch.setattr("fleetcensus.llm.neighbours.MAX_CELL_ROWS", 40)
    vectors = np.random.default_rng(1).standard_normal((900, 7))
    vectors[::3] = 3 * vectors[0]
    rows = list(enumerate(vectors))
    index, result = search(spark, rows + rows[:50], target_recall=1.0)
    assert index.cell_count.max() >= 8
    assert collect_neighbours(result) == brute_force_neighbours(rows, 20)


def test_mean_leaf_size_stays_bounded_when_input_exceeds_sample_size(spark):
    rows = list(enumerate(np.random.default_rng(2).standard_normal((8000, 4))))
    small_index, large_index = (
        TreeIndex.build(create_embeddings_df(spark, rows[:count]), sample_size=1000)
        for count in (1000, 8000)
    )
    assert large_index.leaf_sizes.sum() == 8000
    assert large_index.leaf_sizes.mean() < 1.5 * small_index.leaf_sizes.mean()


def test_handles_fewer_than_k_or_no_candidates(spark):
    rows = [(0, [1.0, 0.0]), (1, [-2.0, 1.0]), (2, [5.0, 5.0]), (20, [0.0, 1.0])]
    assert collect_neighbours(
        search(spark, rows, leaf_size=1)[1]
    ) == brute_force_neighbours(rows, 20)
    assert search(spark, rows[:1])[1].isEmpty() and search(spark, [])[1].isEmpty()


def test_sample_meets_target_recall(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = [(row["vec_id"], row["embedding"]) for row in load(folder, "embeddings")]
    assert (
        recall(
            collect_neighbours(queries.nearest_neighbours(spark, folder)),
            brute_force_neighbours(rows, 20),
        )
        >= 0.9
    )
