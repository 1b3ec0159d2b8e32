"""Read a landing directory as tables of catalog responses and downloads.

The upstream fetcher must save files as ``<landing_dir>/<dataset>/catalog/<any name>.json`` and
``<landing_dir>/<dataset>/files/<last URL path segment>``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, regexp_extract, split, xxhash64

from fleetcensus import schemas
from fleetcensus.operators.skew import join_lookup
from fleetcensus.operators.structure import enforce_schema
from fleetcensus.sources.catalog import choose_resources
from fleetcensus.sources.picks import prune_source_files, source_file_column
from fleetcensus.workspace import checkpoint


def read_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read saved catalog responses, using the file modification time as ``fetched_at``."""
    responses = _read_saved_files(spark, f"{landing_dir}/*/catalog/*.json")
    renamed_df = responses.withColumnsRenamed(
        {"id": "response_id", "saved_at": "fetched_at", "content": "body"}
    )
    return enforce_schema(renamed_df, schemas.CATALOG_RESPONSES)


def read_chosen_downloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the landed file for each dataset's selected resource, with its catalog URL and format.

    Other files are listed but never opened.
    """
    resources = choose_resources(read_responses(spark, landing_dir)).filter(
        "status = 'chosen'"
    )
    file_name = regexp_extract("url", r"\A(?:[^?#]*/)?([^/?#]*)", 1)
    files = _read_saved_files(spark, f"{landing_dir}/*/files/*")
    join_keys = ["dataset", "name"]
    selected_files = resources.select(
        "dataset", file_name.alias("name"), "url", "format"
    )
    selected_files = checkpoint(
        selected_files.join(
            files.select(*join_keys, source_file_column(files)), join_keys
        )
    )
    downloads = join_lookup(
        prune_source_files(files, selected_files), selected_files, join_keys
    )
    renamed_df = downloads.withColumnsRenamed(
        {"id": "file_id", "saved_at": "landed_at"}
    )
    return enforce_schema(renamed_df, schemas.LANDED_FILES)


def _read_saved_files(spark: SparkSession, pattern: str) -> DataFrame:
    return spark.read.load(pattern, format="binaryFile").select(
        xxhash64("path").alias("id"),
        _path_part(-3).alias("dataset"),
        _path_part(-1).alias("name"),
        col("modificationTime").alias("saved_at"),
        "content",
    )


def _path_part(position: int) -> Column:
    return element_at(split("path", "/"), position)
