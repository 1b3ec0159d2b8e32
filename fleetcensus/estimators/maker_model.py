"""Train a classifier on rule-labelled texts to suggest makers for unlabelled ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    log1p,
    mode,
    sequence,
    struct,
    substr,
    when,
)

from fleetcensus.estimators.splits import holdout_split
from fleetcensus.functions.text import standardize, words
from fleetcensus.operators.makers import MakerRules
from fleetcensus.operators.skew import join_lookup
from fleetcensus.session import get_shuffle_partitions
from fleetcensus.workspace import checkpoint

_TEXT = "marca_modelo"

# Dots count as word characters, so "D.R.Q" is one feature rather than three single letters.
_WORD_CHARACTER = r"[\p{L}\p{N}.]"

# A misspelt word still shares most character n-grams of this length with the correct spelling.
_NGRAM_LENGTH = 4

# The score at which a suggestion with no competing votes has a confidence of 0.5.
_EVEN_ODDS_SCORE = 1.0


def suggest_makers(raw_lines: DataFrame, rules: MakerRules) -> DataFrame:
    """Suggest a maker, with a confidence from 0 to 1, for every distinct standardised text.

    The rules only supply labels. Some labelled texts are held out as ``test``, so that consumers
    can evaluate the accuracy of the suggestions.
    """
    raw_texts = raw_lines.select(_TEXT).filter(isnotnull(_TEXT)).distinct()
    texts = checkpoint(
        raw_texts.select(standardize(_TEXT).alias(_TEXT))
        .repartition(get_shuffle_partitions(raw_lines.sparkSession), _TEXT)
        .distinct()
        .withColumn("rule_maker", rules.classify(col(_TEXT)))
        .withColumn("split", holdout_split(_TEXT, label="rule_maker"))
    )
    training = texts.filter("split = 'train'")
    most_common_maker = training.agg(mode("rule_maker", deterministic=True)).scalar()
    suggested = col("suggested_maker")
    return (
        texts.join(predict(texts, fit(training)), _TEXT, "left")
        .withColumn("suggested_maker", coalesce(suggested, most_common_maker))
        .withColumn(
            "confidence", when(suggested.isNotNull(), coalesce("confidence", lit(0)))
        )
    )


def fit(training: DataFrame) -> DataFrame:
    """Find each feature's most frequent maker and weight the feature by its smoothed precision.

    The weight increases with support and drops sharply for features shared by several makers,
    so that many trim-level words together don't outweigh one maker's name.
    """
    precision = col("top.amount") / (col("texts") + 1)
    return checkpoint(
        _extract_features(training.select(_TEXT, "rule_maker"))
        .groupBy("feature", "rule_maker")
        .count()
        .groupBy("feature")
        .agg(_top_maker("count", "rule_maker"), F.sum("count").alias("texts"))
        .select(
            "feature", "top.maker", (precision**4 * -log1p(-precision)).alias("weight")
        )
    )


def predict(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Predict makers by weighted feature voting. Texts with no known features are omitted."""
    confidence = col("top.amount") / (col("all_votes") + _EVEN_ODDS_SCORE)
    return (
        join_lookup(_extract_features(texts.select(_TEXT)), model, ["feature"])
        .groupBy(_TEXT, "maker")
        .agg(F.sum(col("weight") * col("portion")).alias("votes"))
        .groupBy(_TEXT)
        .agg(_top_maker("votes", "maker"), F.sum("votes").alias("all_votes"))
        .select(
            _TEXT,
            col("top.maker").alias("suggested_maker"),
            confidence.alias("confidence"),
        )
    )


def _extract_features(texts: DataFrame) -> DataFrame:
    """Emit one row per word and per character n-gram. A word's n-grams have a total weight of 1."""
    padded_word = concat(lit("<"), "word", lit(">"))
    ngram_count = greatest(length(padded_word) - _NGRAM_LENGTH + 1, lit(1))
    start = col("start")
    ngram = substr(padded_word, start, lit(_NGRAM_LENGTH))
    return (
        texts.withColumn("word", explode(words(_TEXT, _WORD_CHARACTER)))
        .withColumn("start", explode(sequence(lit(0), ngram_count)))
        .withColumn("feature", when(start == 0, padded_word).otherwise(ngram))
        .withColumn("portion", when(start == 0, 1.0).otherwise(1 / ngram_count))
    )


def _top_maker(score: str, maker: str) -> Column:
    """Select the maker with the highest score, breaking ties alphabetically."""
    sort_key = struct(
        -col(score), col(maker).alias("maker"), col(score).alias("amount")
    )
    return F.min(sort_key).alias("top")
