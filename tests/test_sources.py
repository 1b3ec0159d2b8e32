"""Tests for delimited text extracts, rule files and the shared workspace directory."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from fleetcensus import errors, workspace
from fleetcensus.sources.catalog import list_failed_responses
from fleetcensus.sources.delimited import read_delimited
from fleetcensus.sources.tables import Tables
from fleetcensus.stores.serving import serving_database
from tests.brute_force import parse_usable_resources
from tests.support import (
    HEADER,
    create_arrow_table,
    assert_same_rows,
    make_csv_file,
    load,
    collect_rows,
)


@pytest.mark.parametrize("encoding", ["latin-1", "utf-8"])
def test_read_delimited_handles_encodings_quotes_and_nulls(spark, tmp_path, encoding):
    path = tmp_path / "extract.csv"
    path.write_bytes(
        make_csv_file('São;"a;b";"c""d";NA; 1', "", "short;", encoding=encoding)
    )
    df = read_delimited(spark, str(path))
    assert df.columns == HEADER.split(";")
    assert collect_rows(df) == [
        ("São", "a;b", 'c"d', None, " 1"),
        ("short", None, None, None, None),
    ]


def test_read_delimited_supports_multiline_fields(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_bytes(make_csv_file('"a\nb";c', header="x;y"))
    assert collect_rows(read_delimited(spark, str(path), multiline=True)) == [
        ("a\nb", "c")
    ]


@pytest.mark.parametrize("line", ["1;2;3", "1;2;", "1;2;;4"])
def test_read_delimited_raises_on_extra_fields(spark, tmp_path, line):
    path = tmp_path / "extract.csv"
    path.write_bytes(make_csv_file("1;2", line, header="x;y"))
    with pytest.raises(SparkRuntimeException, match="longer than its header"):
        read_delimited(spark, str(path)).collect()


def test_unnumbered_rules_default_to_row_order(spark, tmp_path):
    schema = {"padrao_match": "string", "montadora_canonica": "string"}
    rules = create_arrow_table([("Z", "1"), ("A", "2")], schema)
    pq.write_table(rules, tmp_path / "dim_montadoras.parquet")
    assert Tables(spark, str(tmp_path)).maker_rules().rules == (
        (0, "Z", "1"),
        (1, "A", "2"),
    )


def test_failed_responses_are_listed(spark, folder):
    failed_df = list_failed_responses(Tables(spark, folder).read("catalog_responses"))
    responses = load(folder, "catalog_responses")
    expected = [
        (row["response_id"],)
        for row in responses
        if parse_usable_resources(row["body"]) is None
    ]
    assert_same_rows(failed_df.select("response_id"), expected)


def test_workspace_uses_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs://shared/work/1"
    )
    conf = {"spark.checkpoint.dir": "hdfs://shared/work/"}
    cluster_session = SimpleNamespace(sparkContext=context, conf=conf)
    assert workspace.make_unique_path(cluster_session, "job").startswith(
        "hdfs://shared/work/job-"
    )


def test_cluster_does_not_fall_back_to_local_defaults():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(errors.ConfigurationError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
    with pytest.raises(
        errors.ConfigurationError, match="serving.url"
    ), serving_database(cluster_session):
        pass


def test_scratch_folder_is_removed_after_failure(spark):
    with pytest.raises(OSError, match="full"), workspace.scratch_folder(
        spark, "job"
    ) as folder:
        assert workspace.exists(spark, folder)
        raise OSError("disk full")
    assert not workspace.exists(spark, folder)
