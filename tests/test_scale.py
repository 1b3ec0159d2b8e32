"""Tests that skew-aware operators return exact results and query plans scale to large tables."""

import random
import re
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, row_number, spark_partition_id

from fleetcensus.analysis import trends
from fleetcensus.analysis.quality import repeated_lines, snapshot_quality
from fleetcensus.analysis.texts import text_totals
from fleetcensus.jobs.restatement import SnapshotVersions, restate
from fleetcensus.jobs.silver import build_snapshots
from fleetcensus.operators.codes import NameCodes
from fleetcensus.operators.conform import clean_cells, conform_lines, conform_snapshots
from fleetcensus.operators.metrics import compute_net_additions
from fleetcensus.operators.ordering import with_previous, with_running_total
from fleetcensus.operators.skew import (
    join_lookup,
    select_hot_keys,
    estimate_row_bytes,
    with_group_aggregates,
)
from fleetcensus.plans import fleet, sql
from fleetcensus.schemas import SNAPSHOTS
from fleetcensus.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    read_parquet_bytes,
    create_df,
    run_sql,
    write_tables,
)

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark, as_if_large):
    """Return skewed rows: a third share a hot key, a sixth have a null key, the rest rare keys."""
    rng = random.Random(0)
    keys = ["hot", "hot", None, *["k{}"] * 3]
    rows = [
        (
            row_id,
            (key := keys[row_id % 6]) and key.format(row_id % 499),
            rng.randrange(-2, 5),
        )
        for row_id in rng.sample(range(ROW_COUNT), ROW_COUNT)
    ]
    return create_df(
        spark, rows, {"id": "bigint", "key": "string", "weight": "double"}
    ).repartition(7)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_rows(df):
    partition_counts = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    )
    return max(partition_counts.field("counts").to_pylist())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot_entry", ["hot", "unused"])
def test_join_handles_skew_when_lookup_is_too_large_to_broadcast(
    spark, skewed, how, hot_entry
):
    entries = [(hot_entry, 0), *((f"k{i}", i) for i in range(300))]
    lookup_df = create_df(spark, entries, {"key": "string", "value": "int"})
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_partition_rows(joined_df) < ROW_COUNT / 3


def test_group_aggregates(skewed):
    window = Window.partitionBy("key")
    aggregations = {"sum": (F.sum, "weight"), "least": (F.min, "id")}
    result_df = with_group_aggregates(skewed, ["key"], "id", aggregations)
    expected_df = skewed.select(
        "*", F.sum("weight").over(window), F.min("id").over(window)
    )
    assert_same_rows(result_df, expected_df)
    assert get_max_partition_rows(result_df) < ROW_COUNT / 4


@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals(skewed, group):
    order_by = [desc("weight"), "id"]
    window = Window.partitionBy(group)
    result_df = with_running_total(skewed, group, order_by, "weight")
    expected_df = skewed.select(
        "*",
        row_number().over(window.orderBy(order_by)),
        F.sum("weight").over(window.orderBy(order_by)),
        F.sum("weight").over(window),
    )
    assert_same_rows(result_df, expected_df)
    assert get_max_partition_rows(result_df) < ROW_COUNT / 3


def test_with_previous_matches_lag(skewed):
    result_df = with_previous(skewed, ["key"], ["weight", "id"], ["id"]).select(
        "id", "previous.id"
    )
    window = Window.partitionBy("key").orderBy("weight", "id")
    assert_same_rows(
        result_df.toDF("id", "previous"), skewed.select("id", lag("id").over(window))
    )


def test_ranks_are_stable_after_shuffle_output_loss(spark, skewed):
    result_df = with_running_total(skewed, ["key"], ["id"], "weight")
    before = result_df.collect()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    map_output_tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    assert_same_rows(result_df.collect(), before)


def passes_over(table, job):
    rows_read = table.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    job(table.mapInArrow(count_rows, table.schema)).collect()
    return rows_read.value / table.count()


def test_bronze_scan_count_per_job(spark, awkward_tables, dimensions, lake):
    tables = Tables(spark, awkward_tables)
    count_scans = partial(passes_over, tables.read("fleet_bronze"))
    draft_rules = tables.maker_rules("dim_montadoras_draft")
    versions = SnapshotVersions(spark, lake.root)
    assert count_scans(lambda df: build_snapshots(df, dimensions, lake)) == 2
    assert count_scans(lambda df: conform_snapshots(df, dimensions)) == 2
    assert count_scans(lambda df: restate(df, dimensions, draft_rules, versions)) == 4


def test_trend_queries_scan_snapshots_once(spark, awkward_tables):
    count_scans = partial(
        passes_over, Tables(spark, awkward_tables).read("fleet_snapshots")
    )
    assert count_scans(lambda df: compute_net_additions(df, "uf")) == 1
    assert count_scans(trends.model_net_additions) == 1
    assert count_scans(trends.maker_share_trend) == 1
    assert count_scans(trends.cohort_retention) == 1
    assert count_scans(trends.monthly_fleet_as_of) == 1


@pytest.mark.parametrize(
    ("positive_only", "lines", "vehicles"), [(False, 10, 7), (True, 4, 12)]
)
def test_counts_are_aggregated_before_standardisation(
    spark, positive_only, lines, vehicles
):
    counts = ["2", "4", "-4", "0", " 3", " 3", "-1\t", "1e999", "many", None]
    schema = {"uf": "string", "snapshot": "int", "qtd_veiculos": "string"}
    bronze_df = create_df(
        spark, [("sp", 202501, count) for count in counts], schema
    ).repartition(2)
    totals_df = text_totals(bronze_df, "uf", positive_only=positive_only)
    pre_shuffle_plan = get_executed_plan(totals_df).rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert (
        "java_method" in get_executed_plan(totals_df)
        and "java_method" not in pre_shuffle_plan
    )
    assert_same_rows(totals_df, [("SP", lines, vehicles, 202501, 202501)])


def test_oversized_value_does_not_exclude_hot_keys_from_broadcast(spark, as_if_large):
    rows = [("a", 50), ("b", 49), ("x" * 5000, 1)]
    counts_df = create_df(spark, rows, {"text": "string", "uses": "int"})
    assert_same_rows(
        select_hot_keys(counts_df, "uses", estimate_row_bytes(counts_df)),
        [("a", 50), ("b", 49)],
    )


def test_conform_plan_has_no_shuffle_or_python_udf(spark, awkward_tables, dimensions):
    plan = get_executed_plan(
        conform_lines(Tables(spark, awkward_tables).read("fleet_bronze"), dimensions)
    )
    assert plan.count("FileScan") == 1
    assert not re.search(r"\bExchange|Python|Arrow|RLIKE", plan)


def test_high_cardinality_cleaning_adds_one_scan_and_no_shuffle(skewed):
    raw_df = skewed.selectExpr("id", "key", "string(id % 3 * id) AS n")
    cleaned_df = clean_cells(raw_df.checkpoint(), texts=["key"], numbers=["n"])
    assert get_executed_plan(cleaned_df).count("Union") == 1
    assert not re.search(r"\bExchange", get_executed_plan(cleaned_df))
    assert_same_rows(
        cleaned_df, raw_df.selectExpr("id", "upper(nvl(key, 'nan'))", "double(n)")
    )


def test_metrics_use_column_pruning_and_predicate_pushdown(spark, sample):
    plan = get_executed_plan(fleet.state_profile(spark, sample))
    assert "PushedFilters: [IsNotNull(uf)]" in plan
    assert "modelo" not in plan
    assert plan.count("Exchange") == 1


def test_top_models_applies_group_limit_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(fleet.top_models_by_state(spark, sample)),
    )


def test_snapshot_diff_uses_one_shuffle(spark, sample):
    assert (
        len(
            re.findall(
                r"\bExchange", get_executed_plan(fleet.snapshot_diff(spark, sample))
            )
        )
        == 1
    )


def test_reading_one_snapshot_prunes_other_partitions(spark, awkward_tables, lake):
    silver_df = Tables(spark, awkward_tables).read("fleet_snapshots")
    snapshots_df = lake.silver.add(
        silver_df, silver_df.select("dataset", "snapshot").distinct()
    )
    assert_same_rows(lake.silver.rows(), silver_df)
    # Corrupt the other snapshots' files so that any attempt to read them fails.
    for path in read_parquet_bytes(lake.silver.path):
        if not path.match("snapshot=202303/folder=007-*/*"):
            path.write_bytes(b"spoilt")
    predicate = "snapshot = 202303 AND dataset = '007'"
    assert_same_rows(
        lake.silver.rows(snapshots_df.filter(predicate).checkpoint()),
        silver_df.filter(predicate),
    )


@pytest.fixture(params=[0, 1200])
def fine_rows(request, spark):
    """Return 3,000 Silver rows, nearly all distinct apart from optional duplicates of one row."""
    years = [None, 0.0, -0.0, 2020.0, 2023.0]
    rows = [
        (
            "d",
            202401 + n % 3,
            "SJ" if n % 7 else None,
            "V",
            "Z",
            f"M{n % 61}",
            years[n % 5],
            2,
            4,
        )
        for n in range(3000 - request.param)
    ]
    return create_df(spark, rows + rows[1:2] * request.param, SNAPSHOTS)


def test_snapshot_quality_repartitions_before_aggregating(fine_rows, monkeypatch):
    expected = snapshot_quality(fine_rows).collect()
    monkeypatch.setattr("fleetcensus.operators.skew.ROWS_PER_TASK", 200)
    report_df = snapshot_quality(fine_rows)
    assert ", 15), REPARTITION_BY_NUM" in get_executed_plan(report_df)
    assert_same_rows(report_df, expected)


@pytest.mark.parametrize("compare", [trends.gross_fleet_flows, trends.snapshot_diff])
def test_cohort_comparisons_repartition_before_aggregating(
    fine_rows, monkeypatch, compare
):
    expected = compare(fine_rows).collect()
    monkeypatch.setattr("fleetcensus.operators.skew.ROWS_PER_TASK", 200)
    result_df = compare(fine_rows)
    assert ", 15), REPARTITION_BY_NUM" in get_executed_plan(result_df)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("hot_copies", [0, 600])
def test_find_duplicate_lines_repartitions_before_aggregating(
    spark, tmp_path, monkeypatch, hot_copies
):
    # Synthetic rows: pairs that match after normalisation, empty rows and many distinct rows.
    hot_rows = [
        ("SJ", "Vila", "OBT", "2020", "3", None),
        ("sj", "vila", "obt", "2020", " 3", None),
    ]
    raw_rows = [
        *[
            ("SJ", "Vila", "ZUR", "0", "2", None),
            (" sj", "VILA", "zúr", "-0.0", "2.0", "x"),
        ],
        *[(None, None, None, None, None, "x"), ("nan", None, None, "many", "", None)],
        *[(None,) * 6] * 300,
        *hot_rows * hot_copies,
        *(("SJ", "Vila", f"M{i}", "2020", "1", None) for i in range(1500)),
    ]
    bronze_rows = [(i, "d", 202401, None, *row) for i, row in enumerate(raw_rows)]
    null_key_rows = [(7, None, None, None, *raw_rows[0])] * 2
    folder = write_tables(tmp_path, fleet_bronze=bronze_rows + null_key_rows)
    monkeypatch.setattr("fleetcensus.operators.skew.ROWS_PER_TASK", 200)
    duplicates_df = repeated_lines(Tables(spark, folder).read("fleet_bronze"))

    pre_shuffle_plan = (
        get_executed_plan(duplicates_df)
        .partition("REPARTITION_BY_NUM")[2]
        .partition("FileScan")[0]
    )
    assert pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan
    assert ("Union" in get_executed_plan(duplicates_df)) == bool(hot_copies)
    assert duplicates_df.count() == 3 + bool(hot_copies)
    assert_same_rows(
        duplicates_df, run_sql(folder, sql.build_statement("repeated_lines"))
    )


@pytest.mark.parametrize("most_codes", [1, 1000])
def test_snapshot_diff_dictionary_encodes_names_before_shuffle(
    spark, tmp_path, monkeypatch, most_codes
):
    # Synthetic names: null, empty, very long, and some that collide if concatenated or upper-cased.
    names = [("A", "BC"), ("AB", "C"), ("a", "bc"), ("", ""), ("A", "x" * 500)]
    names += [(None, "BC"), ("A", None), (None, None)]
    rng = random.Random(0)
    choices = (
        [202401, 202402, 202405],
        names,
        names,
        [None, 2020.0],
        [None, 0.0, 1.0, -1.0],
    )
    samples = [map(rng.choice, choices) for _ in range(600)]
    rows = [
        ("d", month, *location, *model, year, n, 0)
        for month, location, model, year, n in samples
    ]
    hot_rows = [("d", 202402, "A", "BC", "A", "BC", 2020, 1, 0)] * 400
    folder = write_tables(tmp_path, fleet_snapshots=rows + hot_rows)
    monkeypatch.setattr("fleetcensus.operators.codes.MOST_CODES", most_codes)
    monkeypatch.setattr("fleetcensus.operators.history._SAMPLED_FOR_CODES", 0.5)
    monkeypatch.setattr("fleetcensus.operators.skew.ROWS_PER_TASK", 200)
    diff_df = fleet.snapshot_diff(spark, folder)

    assert re.search(
        r"Exchange hashpartitioning\(.*_code_montadora_modelo",
        get_executed_plan(diff_df),
    )
    assert "Union" in get_executed_plan(diff_df)
    assert_same_rows(diff_df, run_sql(folder, sql.build_statement("snapshot_diff")))


def test_dictionary_encoding_is_limited_to_most_frequent_short_names(
    spark, monkeypatch
):
    monkeypatch.setattr("fleetcensus.operators.codes.MOST_CODES", 2)
    unencoded_rows = [("rare",), *[("x" * 500,), (None,)] * 9]
    df = create_df(spark, [("a",), ("b",)] * 3 + unencoded_rows, {"name": "string"})
    codes = NameCodes.of(df, ["name"])
    assert_same_rows(codes.encode(df).select("name"), [("",)] * 6 + unencoded_rows)
    assert_same_rows(codes.decode(codes.encode(df)), df)
