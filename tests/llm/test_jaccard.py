from itertools import combinations

import pytest

from fleetcensus.llm import jaccard, queries, sql
from tests.llm.support import (
    collect_by_id,
    documents,
    find_connected_components,
    mutate_words,
    make_edge_case_rows,
    generate_words,
    run_reference_sql,
    texts_by_id,
    words,
)


def make_shingles(text, width):
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return frozenset(b" ".join(tokens[start : start + width]) for start in starts)


def brute_force_jaccard(texts, width=5, percent=80):
    shingle_sets = {
        doc_id: make_shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    edges = {}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                edges[left_id, right_id] = overlap
    roots = find_connected_components(shingle_sets, edges)
    clusters = {
        key: {"n_shingles": len(shingle_sets[key]), "component_id": roots[key]}
        for key in shingle_sets
    }
    return shingle_sets, edges, clusters


def generate_corpus():
    """Generate near-duplicate groups on both sides of the threshold, plus a chain of similar texts.

    About a third of the documents share a boilerplate line.
    """
    texts = []
    for group in range(12):
        original = generate_words(group, 40 + 25 * group)
        texts += [
            mutate_words(original, 100 * group + n, n % 7) for n in range(4 + 3 * group)
        ]
    chain_words = generate_words("chain", 400)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        generate_words(f"own{n}", n % 30) + generate_words("boilerplate", 30)
        for n in range(140)
    ]
    texts += [
        ["Few", "WORDS"],
        ["few", "words"],
        ["few", "words", "more"],
        ["É"],
        ["é"],
    ]
    return [
        (n * 7919 % 1009, " ".join(text)) for n, text in enumerate(texts)
    ] + make_edge_case_rows()


@pytest.fixture
def crowded(monkeypatch, in_small_pieces):
    """Lower limits so small groups exceed ``FAMILY_SETS`` and their shingles become hot keys."""
    monkeypatch.setattr(jaccard, "FAMILY_SETS", 5)
    monkeypatch.setattr(jaccard, "_MATRIX_CELLS", 400)
    monkeypatch.setattr("fleetcensus.llm.shingle_sets.HOT_DOCUMENTS", 4)


def test_clusters_match_brute_force(spark, crowded):
    _, edges, expected = brute_force_jaccard(texts_by_id(generate_corpus()))
    assert len(edges) > 1000
    assert (
        collect_by_id(
            jaccard.find_duplicate_clusters(documents(spark, generate_corpus()))
        )
        == expected
    )


def test_index_finds_duplicates_among_sets_of_frequent_words(spark, crowded):
    rows = [
        (n, " ".join(generate_words(n, 6 + n % 9, vocabulary=22))) for n in range(250)
    ]
    _, _, expected = brute_force_jaccard(dict(rows), width=1, percent=65)
    assert (
        collect_by_id(jaccard.find_duplicate_clusters(documents(spark, rows), 1, 65))
        == expected
    )


def test_similar_pairs_and_exact_duplicates_cover_all_edges(spark, crowded):
    shingle_sets, edges, _ = brute_force_jaccard(texts_by_id(generate_corpus()))
    pairs_df, duplicates_df = jaccard.find_similar_pairs(
        documents(spark, generate_corpus())
    )
    min_ids = {shingles: key for key, shingles in reversed(shingle_sets.items())}
    expected_duplicates = {
        key: min_ids[shingles]
        for key, shingles in shingle_sets.items()
        if shingles and min_ids[shingles] != key
    }
    assert dict(duplicates_df.collect()) == expected_duplicates
    assert sorted(row[:3] for row in pairs_df.collect()) == [
        (*pair, overlap)
        for pair, overlap in edges.items()
        if not expected_duplicates.keys() & set(pair)
    ]


def test_similarity_threshold_is_inclusive(spark):
    rows = list(
        enumerate(map(" ".join, ["abcdefgh", "abcdefghi", "klmnopq", "klmnopqr"]), 1)
    )
    result = collect_by_id(jaccard.find_duplicate_clusters(documents(spark, rows)))
    assert [result[n]["component_id"] for n in (1, 2, 3, 4)] == [1, 1, 3, 4]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, crowded, monkeypatch
):
    tile_counts, original_verify = [], jaccard._verify

    def verify_spy(tiles, *args, **kwargs):
        tile_counts.append(tiles.count())
        return original_verify(tiles, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    original = generate_words("template", 200)
    rows = [
        (n, " ".join([*original[: n % 200], str(n), *original[n % 200 :]]))
        for n in range(600)
    ]
    result = collect_by_id(jaccard.find_duplicate_clusters(documents(spark, rows)))
    assert {row["component_id"] for row in result.values()} == {0}
    assert sum(tile_counts) <= 3 * len(rows) / jaccard.FAMILY_SETS


def test_handles_empty_input(spark):
    assert jaccard.find_duplicate_clusters(documents(spark, [])).isEmpty()


def test_sample_matches_brute_force_and_reference_sql(spark, sample, sample_texts):
    result = collect_by_id(queries.near_duplicate_classes(spark, sample))
    assert (
        result
        == brute_force_jaccard(sample_texts)[2]
        == run_reference_sql(sample, sql.NEAR_DUPLICATE_CLASSES)
    )
