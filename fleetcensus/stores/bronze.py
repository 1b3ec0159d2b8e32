"""Bronze layer: one all-string Parquet table per ingested file, with no business rules applied."""

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    current_timestamp,
    expr,
    lit,
    max_by,
    struct,
    to_json,
    transform,
    when,
)

from fleetcensus.functions.text import repair_encoding
from fleetcensus.operators.layouts import with_column_names
from fleetcensus.operators.skew import join_lookup
from fleetcensus.operators.structure import make_names_unique, named
from fleetcensus.schemas import to_ddl
from fleetcensus.session import run_concurrently
from fleetcensus.stores.keyed import KeyedTable
from fleetcensus.stores.parquet import (
    clear_partition,
    empty_table,
    folder_name,
    build_string_schema,
)
from fleetcensus.stores.small_tables import (
    FIELDS_SCHEMA,
    is_small_table,
    read_small,
    with_folder_layout,
    with_write_strategy,
    write_small_tables,
)
from fleetcensus.workspace import checkpoint, scratch_folder

_PARTITION_COLUMNS = ("dataset_folder", "table_folder")
_RECORDS_SCHEMA = {**dict.fromkeys(_PARTITION_COLUMNS, "string"), **FIELDS_SCHEMA}
_TABLES_SCHEMA = {
    "dataset": "string",
    "bronze_name": "string",
    "path": "string",
    "column_names": "array<string>",
    "row_count": "bigint",
    "landed_at": "timestamp",
    "stored_at": "timestamp",
    "origin": "string",
}


class BronzeStore:
    """Tables stored under ``dataset_folder=.../table_folder=...`` and registered in ``tables``.

    Each table has one string column per header and one row per data record. Parquet requires
    unique column names, so empty headers become ``unnamed`` and duplicates are numbered.

    A single Spark job reads or writes all small tables, and large tables use one job per header
    layout. Driver overhead therefore scales with the number of layouts, not datasets.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.tables = KeyedTable(
            spark, f"{path}/tables", _TABLES_SCHEMA, ["dataset", "bronze_name"]
        )

    def write(self, records: DataFrame, files: DataFrame) -> None:
        """Write each of ``files`` under its dataset and name, overwriting any existing table.

        If ``files`` has an ``md5`` column, tables already fully written from the same download
        (e.g. by a run that failed later) are skipped, since their content would not change.
        """
        md5 = col("md5") if "md5" in files.columns else lit(None).cast("string")
        download_key = concat_ws("/", col("file_id").cast("string"), "layout")
        partition_values = dict(
            zip(_PARTITION_COLUMNS, map(folder_name, ("dataset", "bronze_name")))
        )
        entries = (
            with_column_names(files)
            .withColumnRenamed("bronze_columns", "column_names")
            .withColumns({**partition_values, "layout": F.md5(to_json("column_names"))})
            .withColumns({"path": _partition_path(), "stored_at": current_timestamp()})
            .withColumn("origin", F.md5(concat(md5, download_key)))
            .select("file_id", "layout", *_PARTITION_COLUMNS, *_TABLES_SCHEMA)
        )
        existing_entries = self.tables.read().select(
            "path", struct(*_TABLES_SCHEMA).alias("listed")
        )
        files = with_write_strategy(entries, self.path, is_small_table())
        if files.isEmpty():
            return
        is_up_to_date = expr(
            "origin = listed.origin AND holds != 'nothing'"
        ).eqNullSafe(True)
        pending_files = checkpoint(
            files.join(existing_entries, "path", "left").filter(~is_up_to_date)
        )
        # Clear the origin before overwriting, so a retry never skips a partially written table.
        stale_entries = pending_files.filter("listed.origin IS NOT NULL").select(
            "listed.*"
        )
        if not stale_entries.isEmpty():
            self.tables.upsert(stale_entries.withColumn("origin", lit(None)))
        write_tasks = (
            partial(self._write_small, records, pending_files.filter("single")),
            partial(self._write_parts, records, pending_files.filter("NOT single")),
        )
        run_concurrently(self.spark, write_tasks)
        self.tables.upsert(files)

    def table(self, dataset: str, bronze_name: str) -> DataFrame:
        """Read a Bronze table by dataset and name."""
        is_match = (col("dataset") == dataset) & (col("bronze_name") == bronze_name)
        entry = self.tables.read().filter(is_match).first()
        if entry is None:
            raise KeyError(f"dataset {dataset!r} has no Bronze table {bronze_name!r}")
        return self.spark.read.parquet(f"{self.path}/{entry.path}")

    def latest_tables(self) -> DataFrame:
        """Return the most recently stored ``tables`` entry for each dataset."""
        latest_entry = max_by(
            struct(*_TABLES_SCHEMA), struct("stored_at", "landed_at", "bronze_name")
        )
        return (
            self.tables.read()
            .groupBy("dataset")
            .agg(latest_entry.alias("last"))
            .select("last.*")
        )

    def records(self, entries: DataFrame) -> DataFrame:
        """Return the ``path`` and ``fields`` of every record for the given ``tables`` entries."""
        table_storage = with_folder_layout(
            entries.select("path", "column_names"), self.path
        )
        small_table_records = read_small(
            table_storage.filter("holds = 'single'").select("path"),
            self.path,
            FIELDS_SCHEMA,
        )
        multipart_tables = table_storage.filter("holds != 'single'")
        layouts = (
            multipart_tables.groupBy("column_names").agg(collect_list("path")).collect()
        )
        layout_dfs = run_concurrently(
            self.spark, (partial(self._read_layout, *row) for row in layouts)
        )
        records = reduce(
            DataFrame.union, layout_dfs, empty_table(self.spark, _RECORDS_SCHEMA)
        )
        return records.select(_partition_path(), "fields").unionByName(
            small_table_records
        )

    def _write_small(self, records: DataFrame, files: DataFrame) -> None:
        if not (layouts := files.select("layout", "column_names").distinct().collect()):
            return
        layout_columns = [
            {
                "layout": layout,
                "names": _make_column_names(headers)[len(_PARTITION_COLUMNS) :],
            }
            for layout, headers in layouts
        ]
        table_headers = files.join(
            self.spark.createDataFrame(pa.Table.from_pylist(layout_columns)), "layout"
        )
        output_df = join_lookup(
            records, files.select("file_id", "path"), ["file_id"]
        ).select(
            "path", "record_no", transform("fields", repair_encoding).alias("fields")
        )
        write_small_tables(output_df, self.path, "record_no", headings=table_headers)

    def _write_parts(self, records: DataFrame, files: DataFrame) -> None:
        empty_paths = collect_list(when(col("row_count") == 0, col("path")))
        layouts = files.groupBy("layout", "column_names").agg(
            F.max("row_count"), empty_paths
        )
        if not (layouts := layouts.collect()):
            return
        with scratch_folder(self.spark, "layouts") as staging_dir:
            # Stage the records partitioned by layout so each layout's job scans only its own data.
            (
                join_lookup(
                    records,
                    files.select("file_id", "layout", *_PARTITION_COLUMNS),
                    ["file_id"],
                )
                .select(
                    "layout",
                    *_PARTITION_COLUMNS,
                    transform("fields", repair_encoding).alias("fields"),
                )
                .write.parquet(f"{staging_dir}/records", partitionBy="layout")
            )
            write_tasks = (
                partial(self._write_layout, f"{staging_dir}/records", *row)
                for row in layouts
            )
            run_concurrently(self.spark, write_tasks)

    def _write_layout(
        self,
        staging_dir: str,
        layout: str,
        headers: list[str],
        max_row_count: int,
        empty_paths: list[str],
    ) -> None:
        if max_row_count:
            records = self.spark.read.schema(to_ddl(_RECORDS_SCHEMA)).parquet(
                f"{staging_dir}/layout={layout}"
            )
        else:
            records = empty_table(self.spark, _RECORDS_SCHEMA)
        field_exprs = (f"get(fields, {position})" for position in range(len(headers)))
        output_df = records.selectExpr(*_PARTITION_COLUMNS, *field_exprs).toDF(
            *_make_column_names(headers)
        )
        writer = output_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path, mode="overwrite", partitionBy=list(_PARTITION_COLUMNS)
        )
        for path in empty_paths:
            clear_partition(output_df.drop(*_PARTITION_COLUMNS), f"{self.path}/{path}")

    def _read_layout(self, headers: list[str], paths: list[str]) -> DataFrame:
        column_names = _make_column_names(headers)
        reader = self.spark.read.schema(build_string_schema(column_names)).option(
            "basePath", self.path
        )
        fields = array(*map(named, column_names[len(_PARTITION_COLUMNS) :]))
        return reader.parquet(*(f"{self.path}/{path}" for path in paths)).select(
            *_PARTITION_COLUMNS, fields
        )


def _make_column_names(headers: Sequence[str]) -> list[str]:
    return make_names_unique(
        [*_PARTITION_COLUMNS, *(header or "unnamed" for header in headers)]
    )


def _partition_path() -> Column:
    return concat_ws(
        "/", *(concat(lit(f"{name}="), name) for name in _PARTITION_COLUMNS)
    ).alias("path")
