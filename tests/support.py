"""Build input tables and compare results."""

import io
import json
import math
import uuid
import zipfile
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fleetcensus.sources.tables import TABLE_SCHEMAS

HEADER = "UF;Município;Marca Modelo;Ano Fabricação Veículo CRV;Qtd. Veículos"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def create_arrow_table(rows, schema):
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(folder, **tables):
    """Write all input tables as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def load(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder, query):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def make_zip_archive(*members):
    """Return the bytes of a ZIP archive containing the given (name, bytes) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_csv_file(*lines, header=HEADER, encoding="latin-1", end="\n"):
    return "".join(line + end for line in (header, *lines)).encode(encoding)


def make_catalog_body(*resources):
    return json.dumps({"success": True, "result": {"resources": list(resources)}})


def read_parquet_bytes(folder):
    """Map each Parquet file under a folder to its bytes."""
    return {path: path.read_bytes() for path in Path(folder).rglob("*.parquet")}


def count_spark_jobs(spark, action):
    """Count the Spark jobs triggered by an action."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def collect_rows(result):
    """Return the rows of a Spark DataFrame or Arrow table as tuples, preserving order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual, expected = (
        Counter(
            map(_to_hashable, rows if isinstance(rows, list) else collect_rows(rows))
        )
        for rows in (actual, expected)
    )
    unexpected, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:5]}, missing {missing[:5]}"
    for got, wanted in zip(unexpected, missing):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def _to_hashable(row):
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | datetime)
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
