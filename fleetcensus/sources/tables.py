"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetcensus import schemas
from fleetcensus.errors import DimensionError
from fleetcensus.operators.conform import Dimensions
from fleetcensus.operators.makers import MakerRules
from fleetcensus.operators.structure import enforce_schema

TABLE_SCHEMAS = {
    "catalog_responses": schemas.CATALOG_RESPONSES,
    "landed_files": schemas.LANDED_FILES,
    "hash_ledger": schemas.HASHES,
    "fleet_bronze": schemas.RAW_LINES,
    "fleet_snapshots": schemas.SNAPSHOTS,
    "dim_uf": schemas.STATE_LOOKUP,
    "dim_uf_draft": schemas.STATE_LOOKUP,
    "dim_montadoras": schemas.MAKER_RULES,
    "dim_montadoras_draft": schemas.MAKER_RULES,
}

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables in a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's path."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table lazily with its declared schema, without opening any files."""
        return self.spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
            self.path(name)
        )

    def checked(self, name: str) -> DataFrame:
        """Read a table and enforce its schema, failing on missing columns rather than using nulls."""
        return enforce_schema(
            self.spark.read.parquet(self.path(name)), TABLE_SCHEMAS[name]
        )

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream of existing and newly arriving files."""
        # The file stream source rejects a plain file path; a glob matches a file or a directory.
        escaped_dir = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.folder)
        return (
            self.spark.readStream.schema(schemas.to_ddl(TABLE_SCHEMAS[name]))
            .option("maxFilesPerTrigger", files_per_batch)
            # By default Spark ignores files a week older than the newest one it has seen.
            .option("maxFileAge", "36500d")
            .parquet(f"{escaped_dir}/{{{name}.parquet}}")
        )

    def rule_table(self, name: str = "dim_montadoras") -> DataFrame:
        """Read maker rules. For a single file, ``rule_order`` defaults to the row index."""
        rules = self.spark.read.parquet(self.path(name))
        if "rule_order" not in rules.columns:
            if len(rules.inputFiles()) > 1:
                raise DimensionError(
                    f"{name} spans several files, so it needs a rule_order"
                )
            rules = rules.withColumn("rule_order", col("_metadata.row_index"))
        return enforce_schema(rules, schemas.MAKER_RULES)

    def maker_rules(self, name: str = "dim_montadoras") -> MakerRules:
        """Load and validate maker rules."""
        return MakerRules.load(self.rule_table(name))

    def dimensions(self) -> Dimensions:
        """Load and validate the active state lookup and maker rules."""
        return Dimensions.load(self.checked("dim_uf"), self.rule_table())
