"""Gold layer: metric tables for one snapshot per dataset."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    concat,
    desc,
    explode,
    isnotnull,
    lit,
    map_filter,
    map_from_arrays,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from fleetcensus.functions.numbers import sum_or_zero
from fleetcensus.operators.skew import join_lookup
from fleetcensus.operators.structure import enforce_schema
from fleetcensus.schemas import SNAPSHOT_KEY, Schema
from fleetcensus.session import run_concurrently
from fleetcensus.stores.keyed import KeyedTable
from fleetcensus.stores.parquet import (
    clear_partition,
    folder_name,
    read_or_empty,
    replace_partitions,
)
from fleetcensus.stores.shared_folders import SharedFolders
from fleetcensus.stores.small_tables import (
    is_small_table,
    with_write_strategy,
    write_small_tables,
)
from fleetcensus.workspace import checkpoint, exists, scratch_folder

GOLD_COLUMNS: Schema = {
    "uf": "string",
    "municipio": "string",
    "montadora": "string",
    "modelo": "string",
    "total_veiculos": "double",
    "idade_media": "double",
    "ranking_modelo": "bigint",
    "participacao_pct": "double",
    "frota_atual": "double",
    "frota_anterior": "double",
    "entrada_liquida": "double",
}

# The published tables and their columns, excluding dataset and snapshot.
GOLD_TABLES: Mapping[str, tuple[str, ...]] = {
    "perfil_frota_uf": ("uf", "total_veiculos", "idade_media"),
    "maturidade_municipal": ("uf", "municipio", "total_veiculos", "idade_media"),
    "penetracao_montadoras": ("montadora", "total_veiculos", "participacao_pct"),
    "penetracao_modelos": ("modelo", "total_veiculos", "participacao_pct"),
    "concentracao_modelos": (
        "modelo",
        "total_veiculos",
        "ranking_modelo",
        "participacao_pct",
    ),
    "proxy_emplacamento": ("uf", "frota_atual", "frota_anterior", "entrada_liquida"),
}

# The only table that requires a previous snapshot of the dataset.
NET_ADDITIONS_TABLE = "proxy_emplacamento"

_AGE_SORTED_TABLE = "maturidade_municipal"
_KEYS = ("uf", "municipio", "montadora", "modelo")
_FOLDER_KEY = ["dataset", "gold_table"]
_OUTPUTS_SCHEMA = {
    **SNAPSHOT_KEY,
    "table_names": "array<string>",
    "row_counts": "map<string, bigint>",
}


def get_gold_schema(name: str) -> Schema:
    """Return the schema of a Gold table."""
    return {
        **SNAPSHOT_KEY,
        **{column: GOLD_COLUMNS[column] for column in GOLD_TABLES[name]},
    }


def table_names() -> Column:
    """List the tables produced for a dataset, given its ``snapshot`` and ``previous_snapshot``."""
    required_columns = {
        **dict.fromkeys(GOLD_TABLES, "snapshot"),
        NET_ADDITIONS_TABLE: "previous_snapshot",
    }
    return array_compact(
        array(
            *(
                when(isnotnull(required_columns[name]), name)
                for name in required_columns
            )
        )
    )


def union_gold_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all Gold tables, tagging each row with its table name in ``gold_table``."""
    tagged_dfs = (df.withColumn("gold_table", lit(name)) for name, df in tables.items())
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return union_df.select(*SNAPSHOT_KEY, "gold_table", *GOLD_COLUMNS)


class GoldStore:
    """Tables stored under ``<name>/folder=...`` and registered in ``outputs``.

    Each dataset has a dedicated partition, except for small datasets that arrive in large batches.
    Those share partitions; see :class:`SharedFolders`.

    After a write, any Parquet reader sees only current rows, and sorting a dataset's files by name
    preserves its row order. Datasets with an in-progress or interrupted write are flagged in
    ``outputs`` and excluded by :meth:`read`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.outputs = KeyedTable(
            spark, f"{path}/outputs", _OUTPUTS_SCHEMA, ["dataset"]
        )
        self.shared = SharedFolders(spark, path)

    def write(
        self,
        tables: Mapping[str, DataFrame],
        targets: DataFrame,
        keep_others: bool = True,
    ) -> None:
        """Overwrite the datasets in ``targets``, or all datasets if ``keep_others`` is false.

        ``targets`` has each dataset's ``snapshot`` and ``previous_snapshot``. A dataset with a null
        ``snapshot`` is left with no tables.
        """
        write_table = (
            self._update
            if keep_others and exists(self.spark, self.path)
            else self._replace
        )
        if self.shared.may_hold(targets):
            row_counts = self._write_own_and_shared(
                union_gold_tables(tables), targets, write_table
            )
        else:
            self._withdraw(targets)
            row_counts = self._write_own(
                union_gold_tables(tables), targets, write_table
            )
        outputs = _summarize_outputs(row_counts, targets)
        if keep_others:
            self.outputs.upsert(outputs)
        else:
            self.outputs.replace(outputs)

    def interrupted(self) -> DataFrame:
        """Return the ``outputs`` entries of the datasets whose last write did not complete."""
        return self.outputs.read().filter("table_names IS NULL")

    def read(self, name: str) -> DataFrame:
        """Return the current rows of one table."""
        df = read_or_empty(self.spark, f"{self.path}/{name}", get_gold_schema(name))
        incomplete_datasets = self.interrupted()
        return (
            df
            if incomplete_datasets.isEmpty()
            else df.join(incomplete_datasets, "dataset", "anti")
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Return the current rows of every table."""
        read_tasks = (partial(self.read, name) for name in GOLD_TABLES)
        return dict(zip(GOLD_TABLES, run_concurrently(self.spark, read_tasks)))

    def _withdraw(self, targets: DataFrame) -> None:
        null_columns = dict.fromkeys(("table_names", "row_counts"), lit(None))
        self.outputs.upsert(targets.withColumns(null_columns))

    def _write_own_and_shared(
        self, df: DataFrame, targets: DataFrame, write_table: Callable
    ) -> DataFrame:
        """Write targets to dedicated or shared partitions by size; return per-table row counts."""
        with scratch_folder(self.spark, "gold") as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            df = self.spark.read.schema(df.schema).parquet(f"{staging_dir}/rows")
            row_counts = checkpoint(
                df.groupBy(_FOLDER_KEY).agg(F.count("*").alias("row_count"))
            )
            by_dataset = (
                targets.select("dataset")
                .join(row_counts, "dataset", "full")
                .groupBy("dataset")
            )
            dataset_totals = by_dataset.agg(sum_or_zero("row_count").alias("row_count"))
            assignments = self.shared.place(dataset_totals, self.outputs.read())
            shared_datasets = assignments.filter("NOT moved_out").select(
                "dataset", "folder"
            )
            assigned_df = join_lookup(df, shared_datasets, ["dataset"], "left")

            def write_dedicated_and_shared(
                name: str, output_df: DataFrame, partitions: DataFrame
            ) -> None:
                write_table(name, output_df, partitions)
                shared_df = assigned_df.filter(
                    isnotnull("folder") & (col("gold_table") == name)
                )
                self.shared.write(
                    name,
                    get_gold_schema(name),
                    shared_df,
                    assignments,
                    _get_sort_order(name),
                )

            self._withdraw(targets)
            dedicated_df = assigned_df.filter("folder IS NULL").drop("folder")
            self._write_own(
                dedicated_df,
                targets.join(shared_datasets, "dataset", "anti"),
                write_dedicated_and_shared,
            )
        return row_counts

    def _write_own(
        self, df: DataFrame, targets: DataFrame, write_table: Callable
    ) -> DataFrame:
        """Write each target to its dedicated partitions and return each table's ``row_count``."""
        df = _sort_gold_rows(df)
        is_small = col("in_one_task") & is_small_table()
        partitions = with_write_strategy(_folders(df, targets), self.path, is_small)
        multipart_tables = partitions.filter("NOT single").select(
            *_FOLDER_KEY, "single"
        )
        df = join_lookup(df, multipart_tables, _FOLDER_KEY, "left").fillna(
            {"single": True}
        )
        partitions_by_table = {
            name: partitions.filter(col("gold_table") == name) for name in GOLD_TABLES
        }
        run_concurrently(
            self.spark,
            (
                partial(write_table, name, df, partitions_by_table[name])
                for name in partitions_by_table
            ),
        )
        return partitions

    def _replace(self, name: str, df: DataFrame, partitions: DataFrame) -> None:
        writer = _prepare_partitioned_write(df, name).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(f"{self.path}/{name}", mode="overwrite", partitionBy="folder")
        self._write_small(name, df, partitions.filter("row_count > 0"))

    def _update(self, name: str, df: DataFrame, partitions: DataFrame) -> None:
        """Overwrite the target partitions, clearing any that receive no rows."""
        output_df = _prepare_partitioned_write(df, name)
        replace_partitions(output_df, f"{self.path}/{name}", "folder")
        self._write_small(
            name, df, partitions.filter("row_count > 0 OR holds = 'single'")
        )
        empty_partitions = partitions.filter("row_count = 0 AND NOT single")
        for (path,) in empty_partitions.select("path").toLocalIterator():
            if exists(self.spark, f"{self.path}/{path}"):
                clear_partition(output_df.drop("folder"), f"{self.path}/{path}")

    def _write_small(self, name: str, df: DataFrame, partitions: DataFrame) -> None:
        schema = get_gold_schema(name)
        table_headers = partitions.filter("single").withColumn(
            "names", lit(list(schema))
        )
        if not table_headers.isEmpty():
            table_df = df.filter(col("gold_table") == name).filter("single")
            write_schema = {**schema, "path": "string", "_sequence": "bigint"}
            output_df = enforce_schema(
                table_df.withColumn("path", _partition_path()), write_schema
            )
            write_small_tables(
                output_df, self.path, "_sequence", headings=table_headers
            )


def _get_sort_order(name: str) -> list[Column]:
    """Return the sort order of :func:`_sort_gold_rows`, restricted to one table's columns."""
    measure = "idade_media" if name == _AGE_SORTED_TABLE else "participacao_pct"
    sort_keys = (
        key for key in ("ranking_modelo", measure, *_KEYS) if key in GOLD_TABLES[name]
    )
    return [
        desc(key) if key == measure else asc(key) for key in ("dataset", *sort_keys)
    ]


def _sort_gold_rows(df: DataFrame) -> DataFrame:
    """Sort all tables together; range partitioning spreads large datasets across many tasks."""
    is_age_sorted = col("gold_table") == _AGE_SORTED_TABLE
    measure = when(is_age_sorted, col("idade_media")).otherwise(col("participacao_pct"))
    sorted_df = df.orderBy(
        "dataset", "gold_table", "ranking_modelo", measure.desc(), *_KEYS
    )
    position_columns = {
        "_sequence": monotonically_increasing_id(),
        "_task": spark_partition_id(),
    }
    return checkpoint(sorted_df.withColumns(position_columns))


def _folders(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the partition ``path`` and ``row_count`` for each target dataset and Gold table."""
    in_one_task = (F.min("_task") == F.max("_task")).alias("in_one_task")
    partition_stats = df.groupBy(_FOLDER_KEY).agg(
        F.count("*").alias("row_count"), in_one_task
    )
    return (
        targets.select("dataset", explode(lit(list(GOLD_TABLES))).alias("gold_table"))
        .join(partition_stats, _FOLDER_KEY, "full")
        .fillna({"row_count": 0, "in_one_task": True})
        .withColumn("path", _partition_path())
    )


def _partition_path() -> Column:
    return concat("gold_table", lit("/folder="), folder_name("dataset"))


def _prepare_partitioned_write(df: DataFrame, name: str) -> DataFrame:
    table_df = df.filter(col("gold_table") == name).filter("NOT single")
    write_schema = {**get_gold_schema(name), "folder": "string", "_sequence": "bigint"}
    output_df = enforce_schema(
        table_df.withColumn("folder", folder_name("dataset")), write_schema
    )
    return output_df.sortWithinPartitions("folder", "_sequence").drop("_sequence")


def _summarize_outputs(row_counts: DataFrame, targets: DataFrame) -> DataFrame:
    table_name = col("gold_table")
    row_count = col("row_count")
    count_exprs = (F.max(when(table_name == name, row_count)) for name in GOLD_TABLES)
    counts_by_table = map_from_arrays(lit(list(GOLD_TABLES)), array(*count_exprs))
    nonzero_counts = map_filter(counts_by_table, lambda _, count: count > 0).alias(
        "row_counts"
    )
    entries = targets.select(*SNAPSHOT_KEY, table_names().alias("table_names"))
    return entries.join(
        row_counts.groupBy("dataset").agg(nonzero_counts), "dataset", "left"
    )
