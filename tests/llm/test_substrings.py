import hashlib
from collections import Counter

import pytest

from fleetcensus.llm import parcels, queries, sql
from fleetcensus.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_words,
    run_reference_sql,
    texts_by_id,
    words,
)


def brute_force_kept_words(texts, window):
    words_by_id = {doc_id: words(text) for doc_id, text in texts.items()}

    def get_ngrams(doc_words):
        return [
            " ".join(doc_words[start : start + window])
            for start in range(len(doc_words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for doc_words in words_by_id.values() for ngram in get_ngrams(doc_words)
    )
    kept_by_id = {}
    for doc_id, doc_words in words_by_id.items():
        duplicate_starts = (
            start
            for start, ngram in enumerate(get_ngrams(doc_words))
            if ngram_counts[ngram] > 1
        )
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        kept_by_id[doc_id] = [
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        ]
    return kept_by_id


def assert_matches_brute_force(spark, rows, window):
    texts = texts_by_id(rows)
    result = collect_by_id(remove_repeated_passages(documents(spark, rows), window))
    expected = brute_force_kept_words(texts, window)
    assert {doc_id: row["text"] for doc_id, row in result.items()} == {
        doc_id: " ".join(kept_words) for doc_id, kept_words in expected.items()
    }
    for doc_id, row in result.items():
        assert row["n_words"] == len(words(texts[doc_id]))
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["spans"]
        )
        assert row["n_removed"] == row["n_words"] - len(expected[doc_id])
    return result


def test_removes_only_full_window_duplicates_at_any_offset(spark, in_small_pieces):
    rows = []
    for offset in range(40):
        for length in (34, 35):
            passage = generate_words(f"{offset}/{length}", length)
            for prefix_length in (offset, 3 * offset % 7):
                doc_id = len(rows)
                doc_words = (
                    [f"{doc_id}a{n}" for n in range(prefix_length)]
                    + passage
                    + [f"{doc_id}z"] * (doc_id % 3)
                )
                rows.append((doc_id, "\n ".join(doc_words)))
    result = assert_matches_brute_force(spark, rows + make_edge_case_rows(), 35)
    assert [result[doc_id]["n_removed"] for doc_id in range(len(rows))] == [
        0,
        0,
        35,
        35,
    ] * 40


@pytest.mark.parametrize("window", [1, 2, 9, 12])
def test_dense_overlapping_duplicates_match_brute_force(spark, in_small_pieces, window):
    assert_matches_brute_force(
        spark,
        [(n, " ".join(generate_words(n, n % 70, vocabulary=2))) for n in range(150)],
        window,
    )


def test_removes_duplicates_within_and_across_documents(spark):
    shared_passage = generate_words("common", 60)
    rows = [
        (
            n,
            " ".join(
                generate_words(n, n % 25) + shared_passage * (n % 3 == 0) + [str(n)]
            ),
        )
        for n in range(300)
    ]
    rows += [
        (1000, "x " * 35),
        (1001, "y " * 36),
        (1002, " ".join(generate_words("twice", 40) * 2)),
    ]
    result = assert_matches_brute_force(spark, rows, 35)
    assert [result[n]["n_removed"] for n in (1000, 1001, 1002, 30, 31)] == [
        0,
        36,
        80,
        60,
        0,
    ]
    assert result[30]["spans"] == [{"start": 5, "end": 65}]


def test_passage_repeated_in_every_chunk_causes_no_bucket_skew(
    spark, in_small_pieces, monkeypatch
):
    hot_key_count = spark.sparkContext.accumulator(0)
    per_bucket = parcels.per_bucket

    def per_bucket_spy(packed_df, buckets, types, handle, schema, *combine):
        def counting_handler(keys, *columns):
            hot_key_count.add(
                sum(count > 10 for count in Counter(keys[keys != 0].tolist()).values())
            )
            return handle(keys, *columns)

        is_bucketed_by_key = schema == parcels.SCHEMA
        return per_bucket(
            packed_df,
            buckets,
            types,
            counting_handler if is_bucketed_by_key else handle,
            schema,
            *combine,
        )

    monkeypatch.setattr(parcels, "per_bucket", per_bucket_spy)
    shared_passage = generate_words("common", 60)
    rows = [
        (n, " ".join([*generate_words(n, 600 + n), f"a{n}", *shared_passage]))
        for n in range(60)
    ]
    assert {
        row["n_removed"] for row in assert_matches_brute_force(spark, rows, 35).values()
    } == {60}
    assert hot_key_count.value == 0


def test_handles_empty_input_and_input_without_duplicates(spark):
    assert assert_matches_brute_force(spark, [], 35) == {}
    assert (
        assert_matches_brute_force(spark, [(1, None), (2, "short")], 35)[2]["text"]
        == "short"
    )


def test_sample_matches_brute_force_and_reference_sql(spark, sample, sample_texts):
    result = collect_by_id(queries.repeated_passages(spark, sample))
    assert result == run_reference_sql(sample, sql.REPEATED_PASSAGES)
    assert {doc_id: row["kept_sha256"] for doc_id, row in result.items()} == {
        doc_id: hashlib.sha256(" ".join(kept_words).encode()).hexdigest()
        for doc_id, kept_words in brute_force_kept_words(sample_texts, 35).items()
    }
