"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, md5, when


def holdout_split(key: str, label: str) -> Column:
    """Assign each row to ``unlabelled``, ``test`` (3/16 of keys, by hash) or ``train``."""
    return (
        when(isnull(label), "unlabelled")
        .when(md5(key).rlike("^[012]"), "test")
        .otherwise("train")
    )
