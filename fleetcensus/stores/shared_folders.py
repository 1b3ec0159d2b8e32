"""Pack small datasets into shared files to reduce per-file overhead.

A dataset is assigned to a shared folder once, before any of its rows are written there. Every later
write, including the retry of an interrupted one, therefore knows which files may need rewriting.
"""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, pmod, xxhash64

from fleetcensus.errors import ConfigurationError
from fleetcensus.operators.structure import enforce_schema
from fleetcensus.schemas import Schema
from fleetcensus.stores.keyed import KeyedTable
from fleetcensus.stores.small_tables import (
    read_small,
    with_folder_layout,
    write_small_tables,
)
from fleetcensus.workspace import checkpoint, exists, mounted_path

# If a write adds at most this many small datasets, each gets a dedicated folder.
MAX_DEDICATED_FOLDERS = 100
DATASETS_PER_FOLDER = 500
ROWS_PER_DATASET = 2_000

_PLACEMENTS_SCHEMA = {"dataset": "string", "folder": "string", "moved_out": "boolean"}


class SharedFolders:
    """Shared files under ``<table>/folder=shared_<id>``. ``places`` maps datasets to folders.

    A dataset that exceeds the row limit is marked ``moved_out`` and permanently moves to a
    dedicated folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.places = KeyedTable(
            spark, f"{root}/places", _PLACEMENTS_SCHEMA, ["dataset"]
        )

    def may_hold(self, datasets: DataFrame) -> bool:
        """Return whether any of the datasets could be in, or be assigned to, a shared folder."""
        has_placements = exists(self.spark, self.places.path)
        if mounted_path(self.spark, self.root):
            return has_placements or datasets.count() > MAX_DEDICATED_FOLDERS
        if has_placements:
            raise ConfigurationError(
                f"{self.root} has shared folders; write it by a mounted path"
            )
        return False

    def place(self, sizes: DataFrame, existing: DataFrame) -> DataFrame:
        """Upsert and return folder placements for the datasets with a ``row_count`` in ``sizes``.

        Datasets in ``existing`` that have no placement keep their dedicated folders and get no entry.
        """
        is_small = col("row_count") <= ROWS_PER_DATASET
        joined = checkpoint(sizes.dropna().join(self.places.read(), "dataset", "left"))
        assigned = joined.filter("folder IS NOT NULL")
        placements = assigned.withColumn("moved_out", col("moved_out") | ~is_small)
        updates = assigned.filter(~is_small).filter("NOT moved_out")
        updates = updates.withColumn("moved_out", lit(True))

        new_df = joined.filter(isnull("folder") & is_small).join(
            existing, "dataset", "anti"
        )
        if (count := new_df.count()) > MAX_DEDICATED_FOLDERS:
            bucket = pmod(
                xxhash64("dataset"), lit(math.ceil(count / DATASETS_PER_FOLDER))
            )
            folder = concat(lit(f"shared_{uuid.uuid4().hex}_"), bucket.cast("string"))
            new_df = new_df.withColumns({"folder": folder, "moved_out": lit(False)})
            placements = placements.unionByName(new_df)
            updates = updates.unionByName(new_df)
        if not updates.isEmpty():
            self.places.upsert(updates)
        return checkpoint(placements.select(*_PLACEMENTS_SCHEMA))

    def write(
        self,
        table: str,
        schema: Schema,
        df: DataFrame,
        placements: DataFrame,
        sort_by: Sequence[Column],
    ) -> None:
        """Replace the rows of the datasets in ``placements`` with ``df``, sorted by ``sort_by``.

        ``df`` must have a ``folder`` column. Rows of other datasets in the same folders are
        preserved. Each file is replaced atomically, so an interrupted write cannot lose them.
        """
        path = concat(lit(f"{table}/folder="), "folder").alias("path")
        folders = with_folder_layout(placements.select(path).distinct(), self.root)
        stored_df = read_small(
            folders.filter("holds != 'nothing'").select("path"), self.root, schema
        )
        unchanged_df = stored_df.join(placements, "dataset", "anti")
        new_df = enforce_schema(
            df.withColumn("path", path), {**schema, "path": "string"}
        )
        headers = folders.withColumn("names", lit(list(schema)))
        write_small_tables(
            new_df.unionByName(unchanged_df), self.root, *sort_by, headings=headers
        )
