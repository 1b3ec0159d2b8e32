"""Numeric parsing of dirty text, and sums that treat null as zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, when

from fleetcensus.functions.text import standardize

# Stricter than Spark's cast, which also accepts "12D", "0x1p3", "inf" and "NaN".
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:E[+-]?[0-9]++)?\z"


def parse_number(text: Column) -> Column:
    """Parse text as a finite number with ``.`` as the decimal separator, or return null.

    Only values that are not already valid numbers incur the cost of standardisation.
    """
    cleaned = regexp_extract(standardize(text), _DECIMAL, 0)
    return _to_finite_double(when(text.rlike(_DECIMAL), text).otherwise(cleaned))


def plain_number(text: Column) -> Column:
    """Parse only values that need no cleaning, so the expression runs entirely in codegen."""
    return _to_finite_double(when(text.rlike(_DECIMAL), text))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group, returning 0 if all its values are null."""
    return coalesce(F.sum(value), lit(0))


def _to_finite_double(text: Column) -> Column:
    return nullif(nullif(text.try_cast("double"), lit(math.inf)), lit(-math.inf))
