"""Read semicolon-delimited files from storage, parallelizing the read regardless of file size."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, raise_error, when

from fleetcensus.functions.text import repair_encoding
from fleetcensus.operators.structure import make_names_unique
from fleetcensus.sources.blocks import FIELD_PATTERN
from fleetcensus.sources.downloads import ENCODING, missing_as_null


def read_delimited(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read files with a common header into string columns named after that header.

    Repairs the encoding, converts missing values to null and pads short records. A record with
    more fields than the header fails the job. Set ``multiline`` if quoted fields contain line
    breaks; Spark then reads each file in a single task.
    """
    options = {
        "sep": ";",
        "header": True,
        "encoding": ENCODING,
        "escape": '"',
        "multiLine": multiline,
        # Captures the raw text of records with the wrong field count. Requires column pruning off.
        "columnNameOfCorruptRecord": "_misfit",
        "columnPruning": False,
    }
    headers = make_names_unique(
        map(_repair_header, spark.read.options(**options).csv(path).columns)
    )
    raw_columns = [f"cell_{position}" for position in range(len(headers))]
    has_extra_fields = col("_misfit").rlike(
        rf"\A[\r\n]*+(?:{FIELD_PATTERN};){{{len(headers)}}}"
    )
    message = concat_ws(
        ": ", lit(f"a record in {path} is longer than its header"), raw_columns[0]
    )
    return (
        spark.read.options(**options)
        .csv(path, ", ".join(f"{name} string" for name in [*raw_columns, "_misfit"]))
        .filter(when(has_extra_fields, raise_error(message)).otherwise(True))
        .select(*(repair_encoding(missing_as_null(col(name))) for name in raw_columns))
        .toDF(*headers)
    )


def _repair_header(header: str) -> str:
    with suppress(UnicodeError):
        return header.encode(ENCODING).decode()
    return header
