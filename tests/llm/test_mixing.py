from collections import defaultdict

import pyarrow as pa
import pytest

from fleetcensus.llm import queries
from fleetcensus.llm.mixing import mix_sources
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_edge_case_rows,
    table,
    words,
)

SOURCE_DOCUMENTS_SCHEMA = DOCUMENTS_SCHEMA.append(pa.field("source", pa.string()))
DOCUMENT_METRICS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "size": pa.int64(),
        "quality": pa.float64(),
    }
)
WEIGHTS_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})


def brute_force_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            remaining -= targets[name]
            del weights[name]


def assert_valid_mixture(result):
    rows_by_source = defaultdict(list)
    for row in result.values():
        rows_by_source[row["source"]].append(row)
    sizes = {
        name: sum(row["size"] for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in brute_force_targets(sizes).items():
        rows = rows_by_source[name]
        assert {row["source_size"] for row in rows} == {sizes[name]}
        assert all(row["target"] == pytest.approx(target) for row in rows)
        abs_error = abs(sum(row["taken"] for row in rows) - target)
        assert abs_error <= max(row["size"] for row in rows) / 2
        epochs = int(target / (sizes[name] or 1))
        assert {row["copies"] for row in rows} <= {epochs, min(epochs + 1, 2)}
        assert all(row["taken"] == row["copies"] * row["size"] for row in rows)


def test_meets_targets_with_skewed_source_and_edge_case_rows(spark):
    names = ["hot", "hot", "hot", "Z", "a", "é", "￿", "😀", "", None]
    rows = [(n, "word " * (n % 17), names[n % 10]) for n in range(3000)]
    rows += [(*row, "odd") for row in make_edge_case_rows()] + [
        (5000, None, "no words")
    ]
    result = collect_by_id(
        queries.plan_mix(table(spark, rows, SOURCE_DOCUMENTS_SCHEMA))
    )
    assert result.keys() == {row[0] for row in rows} - {None}
    assert_valid_mixture(result)
    assert (
        collect_by_id(
            queries.plan_mix(
                table(spark, rows[::-1], SOURCE_DOCUMENTS_SCHEMA, partitions=7)
            )
        )
        == result
    )


def test_samples_documents_in_proportion_to_quality(spark):
    qualities = [1.0, 3.0, 0.0, None, float("nan"), -1.0]
    rows = [(n, "a", 1, qualities[n % 6]) for n in range(60_000)]
    rows += [(-1, "unweighted", 0, 1.0), (-2, "a", None, 1.0), (-3, "a", -5, 1.0)]
    weights_df = table(spark, [("a", 1.0), ("a", 1.0), ("absent", 9.0)], WEIGHTS_SCHEMA)
    mixed_df = mix_sources(
        table(spark, rows, DOCUMENT_METRICS_SCHEMA),
        weights_df,
        budget=0.02,
        max_epochs=1,
    )
    sampled_sizes = dict(mixed_df.groupBy(mixed_df.doc_id % 6).sum("taken").collect())
    assert sum(sampled_sizes.values()) == sampled_sizes[0] + sampled_sizes[1] == 1200
    assert sampled_sizes[1] / sampled_sizes[0] == pytest.approx(2.9, abs=0.45)


def test_excess_budget_caps_weighted_sources_at_max_epochs(spark):
    rows = [(1, "a", 10, 1.0), (2, "b", 5, 1.0), (3, "unweighted", 7, 1.0)]
    weights_df = table(spark, [("a", 1.0), ("b", 30.0)], WEIGHTS_SCHEMA)
    mixed_df = mix_sources(
        table(spark, rows, DOCUMENT_METRICS_SCHEMA),
        weights_df,
        budget=100,
        max_epochs=3,
    )
    assert dict(mixed_df.select("doc_id", "copies").collect()) == {1: 3, 2: 3, 3: 0}


def test_handles_empty_input(spark):
    assert queries.plan_mix(table(spark, [], SOURCE_DOCUMENTS_SCHEMA)).isEmpty()


def test_sample_meets_targets(spark, sample, sample_texts):
    result = collect_by_id(queries.source_mix(spark, sample))
    sizes = {key: len(words(text)) for key, text in sample_texts.items()}
    assert {key: row["size"] for key, row in result.items()} == sizes
    assert_valid_mixture(result)
