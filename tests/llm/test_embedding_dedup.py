import numpy as np
import pytest

from fleetcensus.llm import queries
from fleetcensus.llm.balls import Balls
from fleetcensus.llm.embedding_dedup import (
    NNDescentConfig,
    _NNDescent,
    find_near_duplicates,
)
from tests.llm.support import (
    collect_by_id,
    create_embeddings_df,
    find_connected_components,
    make_invalid_embeddings,
)
from tests.support import load

DIMENSION = 32


def brute_force_dedup(rows):
    ids = [key for key, _ in rows]
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    roots = find_connected_components(
        ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency)))
    )
    return {
        key: (degree, roots[key], roots[key] == key)
        for key, degree in zip(ids, adjacency.sum(1))
    }


def collect_dedup_results(df):
    rows = collect_by_id(df.drop("audited_recall"), "vec_id")
    return {key: tuple(row.values()) for key, row in rows.items()}


def generate_test_embeddings():
    """Generate singletons, scaled pairs, a dense and a sparse cluster, a chain and exact duplicates."""
    rng = np.random.default_rng(0)

    def sample_noise(count):
        return rng.standard_normal((count, DIMENSION))

    singletons = sample_noise(500)
    angles = np.arange(12)[:, None] * 0.3
    groups = [
        singletons,
        7 * (singletons[:60] + 0.15 * sample_noise(60)),
        sample_noise(1) + 0.05 * sample_noise(150),
        sample_noise(1) + 0.3 * sample_noise(80),
        np.cos(angles) * np.eye(DIMENSION)[0] + np.sin(angles) * np.eye(DIMENSION)[1],
        np.tile(singletons[0], (300, 1)),
    ]
    vectors = np.concatenate(groups)
    return list(zip(rng.permutation(len(vectors)).tolist(), vectors))


def test_degrees_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("fleetcensus.llm.embedding_dedup.TILE_SIDE", 48)
    rows = generate_test_embeddings()
    invalid_rows = make_invalid_embeddings(DIMENSION)
    result = find_near_duplicates(
        create_embeddings_df(spark, rows + rows[:30] + invalid_rows)
    )
    singletons = {key: (0, key, True) for key, _ in invalid_rows if key is not None}
    assert collect_dedup_results(result) == brute_force_dedup(rows) | singletons


def test_bridge_edge_merges_clusters_with_interleaved_ids(spark):
    # The last two vectors form the bridge. Each has eleven closer neighbours, all with smaller ids.
    angles = np.array([0, 0.73] * 11 + [0.15, 0.58])[:, None]
    vectors = (
        np.cos(angles) * np.eye(DIMENSION)[0] + np.sin(angles) * np.eye(DIMENSION)[1]
    )
    vectors += 0.002 * np.random.default_rng(3).standard_normal(vectors.shape)
    rows = list(enumerate(vectors))
    expected = brute_force_dedup(rows)
    assert [row[:2] for row in expected.values()] == [(11, 0)] * 22 + [(12, 0)] * 2
    assert (
        collect_dedup_results(find_near_duplicates(create_embeddings_df(spark, rows)))
        == expected
    )


def test_dense_cluster_degrees_are_exact_without_materializing_all_pairs(
    spark, monkeypatch
):
    edge_counts, original_settle = [], Balls.settle

    def settle_spy(balls, found):
        edge_counts.append(found.count())
        return original_settle(balls, found)

    monkeypatch.setattr(Balls, "settle", settle_spy)
    monkeypatch.setattr("fleetcensus.llm.balls.MEMBERS_PER_TILE", 300)
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.standard_normal((DIMENSION, DIMENSION)))[0]
    # A second cluster and ten single vectors lie at the similarity threshold from the first centre.
    at_threshold = 0.9 * axes[0] + np.sqrt(1 - 0.9**2) * axes[1:12]
    centres = np.repeat([axes[0], *at_threshold], [1200, 400, *[1] * 10], axis=0)
    clustered = centres + 0.006 * rng.standard_normal(centres.shape)
    rows = list(
        enumerate(
            [*clustered, *clustered[::40], *rng.standard_normal((500, DIMENSION))]
        )
    )
    expected = brute_force_dedup(rows)
    assert (
        collect_dedup_results(find_near_duplicates(create_embeddings_df(spark, rows)))
        == expected
    )
    assert edge_counts[0] < sum(degree for degree, _, _ in expected.values()) / 100


def test_audit_detects_poor_seeding_and_nn_descent_recovers(spark):
    df = create_embeddings_df(spark, generate_test_embeddings())
    expected = brute_force_dedup(generate_test_embeddings())
    poor_seeding = {"seed_bucket": 4, "seed_coverage": 0.3, "neighbours": 4}
    with pytest.warns(UserWarning, match="audited recall"):
        single_pass_df = find_near_duplicates(
            df, descent=NNDescentConfig(**poor_seeding, max_passes=1)
        )
    assert single_pass_df.first().audited_recall < 0.98
    assert all(
        row[0] <= expected[key][0]
        for key, row in collect_dedup_results(single_pass_df).items()
    )

    converged = collect_dedup_results(
        find_near_duplicates(df, descent=NNDescentConfig(**poor_seeding))
    )
    assert (
        np.mean([converged[key][0] / row[0] for key, row in expected.items() if row[0]])
        >= 0.98
    )


def run_graph_audit(spark, pairs, found, lone=0, crowd=1, **settings):
    """Return the audited recall for ``pairs`` duplicate pairs, with edges only for those in ``found``.

    The graph also has ``lone`` isolated nodes. Node 0 represents ``crowd`` identical vectors.
    """
    vectors = np.random.default_rng(4).standard_normal((pairs + lone, DIMENSION))
    vectors = np.repeat(vectors, [2] * pairs + [1] * lone, axis=0).tolist()
    nodes = [
        (key, vector, 0.0, 1 if key else crowd) for key, vector in enumerate(vectors)
    ]
    schema = "vec_id long, embedding array<double>, radius double, copies long"
    edges = [(2 * pair + end, 2 * pair + 1 - end) for pair in found for end in (0, 1)]
    nodes_df = spark.createDataFrame(nodes, schema)
    num_vectors = len(nodes) - 1 + crowd
    search = _NNDescent(
        nodes_df, num_vectors, DIMENSION, 0.9, NNDescentConfig(**settings)
    )
    return search._audit(spark.createDataFrame(edges, "vec_id long, other long"), 1)


def test_audit_keeps_sampling_until_it_finds_rare_edges(spark):
    assert run_graph_audit(
        spark, pairs=2, found=[0], lone=1200, audit_size=300
    ) == pytest.approx(0.5)


def test_audit_weights_nodes_by_duplicate_count(spark):
    recall = run_graph_audit(spark, pairs=100, found=range(1, 100), crowd=5000)
    assert recall == pytest.approx(198 / 5199)


def test_large_duplicate_group_does_not_mask_missed_edges_in_audit(spark):
    assert run_graph_audit(spark, pairs=10, found=[0], crowd=5000) == pytest.approx(0.1)


def test_audited_recall_is_null_without_edges(spark):
    result = find_near_duplicates(
        create_embeddings_df(spark, list(enumerate(np.eye(3))))
    )
    assert dict(result.dtypes)["audited_recall"] == "double"
    assert [row.audited_recall for row in result.collect()] == [None] * 3


def test_handles_empty_input_and_single_vector(spark):
    assert find_near_duplicates(create_embeddings_df(spark, [])).isEmpty()
    assert collect_dedup_results(
        find_near_duplicates(create_embeddings_df(spark, [(4, [1.0])]))
    ) == {4: (0, 4, True)}


def test_sample_matches_brute_force(spark, sample):
    rows = [(row["vec_id"], row["embedding"]) for row in load(sample, "embeddings")]
    assert collect_dedup_results(
        queries.embedding_duplicates(spark, sample)
    ) == brute_force_dedup(rows)
