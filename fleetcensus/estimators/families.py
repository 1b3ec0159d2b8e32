"""Group model names that differ only by alias, import prefix, engine or trim into families."""

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    isnull,
    lit,
    regexp_replace,
    split,
    try_element_at,
    when,
)

from fleetcensus.functions.literals import nested_literal
from fleetcensus.functions.numbers import sum_or_zero
from fleetcensus.functions.text import collapse_whitespace
from fleetcensus.operators.makers import MakerRules, to_java_pattern
from fleetcensus.operators.metrics import sort_within_snapshots, compute_pareto
from fleetcensus.operators.skew import join_lookup, with_group_aggregates
from fleetcensus.operators.totals import aggregate_fleet_totals
from fleetcensus.workspace import checkpoint

# Prefixes that the registry uses to mark imported vehicles.
IMPORT_PREFIXES = ("I", "IMP")

_MODEL = ["montadora", "modelo"]


def assign_families(models: DataFrame, rules: MakerRules) -> DataFrame:
    """Add ``family`` to a table with one row per maker and model.

    Removes the maker's own aliases, plus any leading import prefixes and other makers' names. All
    maker names come from ``rules``. The family is the first remaining word, the *stem*, plus the
    second word unless either contains a digit (as engine names do) or the second is a trim level.
    It counts as a trim level if the same maker also has the stem with no qualifying second word.
    Models are only compared within a maker, so other makers' models cannot change its families.
    """
    names = {*IMPORT_PREFIXES, *(rule.maker for rule in rules.rules)}
    names |= {rule.pattern for rule in rules.rules if not rule.is_expression}
    longest_first = sorted(filter(None, names), key=lambda name: (-len(name), name))
    prefix = rf"\A(?:(?:{'|'.join(map(re.escape, longest_first))})(?: |\z))++"
    words = split(
        regexp_replace(collapse_whitespace(_remove_maker_aliases(rules)), prefix, ""),
        " ",
    )
    stem = get("words", 0)
    second_word = get("words", 1)
    is_candidate_word = second_word.rlike(r"\p{L}") & ~concat(stem, second_word).rlike(
        "[0-9]"
    )
    tokenized = checkpoint(
        models.withColumn("words", words).select(
            *models.columns,
            stem.alias("stem"),
            when(is_candidate_word, second_word).alias("word"),
        )
    )
    stem_aggs = {"stands_alone": (F.max, isnull("word"))}
    family = concat_ws(" ", "stem", when(~col("stands_alone"), col("word")))
    return with_group_aggregates(
        tokenized, ["montadora", "stem"], "modelo", stem_aggs
    ).select(*models.columns, family.alias("family"))


def model_families(silver: DataFrame, rules: MakerRules) -> DataFrame:
    """Map every stored model name to its family, with row and vehicle counts."""
    models = silver.groupBy(_MODEL).agg(
        count("*").alias("row_count"),
        sum_or_zero("quantidade_veiculos").alias("vehicles"),
    )
    family_aggs = {
        "family_models": (F.sum, lit(1)),
        "family_vehicles": (F.sum, "vehicles"),
    }
    return with_group_aggregates(
        assign_families(models, rules), ["montadora", "family"], "modelo", family_aggs
    ).select(*_MODEL, "family", "row_count", "vehicles", *family_aggs)


def family_pareto(silver: DataFrame, rules: MakerRules) -> DataFrame:
    """Rank each snapshot's model families, with the cumulative fraction of the fleet."""
    totals = checkpoint(aggregate_fleet_totals(silver, *_MODEL))
    families = checkpoint(assign_families(totals.select(_MODEL).distinct(), rules))
    pareto = compute_pareto(
        join_lookup(totals, families, _MODEL), "montadora", "family", rank="ranking"
    )
    return sort_within_snapshots(pareto, "ranking")


def _remove_maker_aliases(rules: MakerRules) -> Column:
    aliases = defaultdict(list)
    for rule in rules.rules:
        if rule.pattern and rule.maker is not None:
            aliases[rule.maker].append(
                to_java_pattern(rf"(?<!\S)(?:{rule.pattern})(?!\S)")
            )
    patterns = try_element_at(
        nested_literal(aliases, "map<string, array<string>>"), "montadora"
    )
    return aggregate(
        coalesce(patterns, array()),
        col("modelo"),
        lambda name, pattern: regexp_replace(name, pattern, lit(" ")),
    )
