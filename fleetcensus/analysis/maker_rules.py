"""Reports for maintaining the maker rules. Rules are evaluated per distinct text, not per row."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    sort_array,
    transform,
    when,
)

from fleetcensus.analysis.texts import text_totals
from fleetcensus.functions.literals import nested_literal
from fleetcensus.functions.numbers import sum_or_zero
from fleetcensus.functions.text import words
from fleetcensus.operators.conform import (
    Census,
    source_cells,
    with_number,
    with_standard_text,
)
from fleetcensus.operators.dictionary import apply_per_distinct_value
from fleetcensus.operators.makers import MakerRules
from fleetcensus.operators.ordering import with_rank
from fleetcensus.operators.skew import join_lookup
from fleetcensus.operators.structure import has_non_null_cell
from fleetcensus.schemas import MAKER_RULES, RAW_CELLS, SNAPSHOT_KEY
from fleetcensus.workspace import checkpoint

_TEXT = "marca_modelo"
_PICKS_SCHEMA = (
    "array<struct<pick: int, word: string, texts: bigint, vehicles: double>>"
)


def unclassified_backlog(raw_lines: DataFrame, rules: MakerRules) -> DataFrame:
    """Rank all unclassified texts by the number of vehicles excluded from the metrics."""
    texts = text_totals(raw_lines.filter(isnotnull(_TEXT)), _TEXT)
    unclassified = texts.filter(rules.classify(col(_TEXT)).isNull())
    return with_rank(unclassified, [], [desc("vehicles"), _TEXT], "priority")


def rule_usage(raw_lines: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Count how often each rule matches and how often it takes precedence.

    Each rule is labelled ``unused``, ``shadowed`` or ``effective``.
    """
    rules = MakerRules.load(rule_table)
    is_winner = col("rule") == col("winner")
    usage = (
        _with_rule_matches(raw_lines, rules)
        .withColumn("winner", array_max("matches"))
        .withColumn("rule", explode_outer("matches"))
        .groupBy(rules.order_of(col("rule")).alias("rule_order"))
        .agg(
            F.sum("row_count").alias("matched_rows"),
            F.count("*").alias("matched_texts"),
            F.sum(when(is_winner, col("row_count"))).alias("won_rows"),
            F.sum(when(is_winner, col("vehicles"))).alias("won_vehicles"),
        )
    )
    status = (
        when(col("matched_rows") == 0, "unused")
        .when(col("won_rows") == 0, "shadowed")
        .otherwise("effective")
    )
    rules_with_usage = rule_table.select(*MAKER_RULES).join(usage, "rule_order", "left")
    return rules_with_usage.fillna(0).withColumn("status", status)


def rule_conflicts(raw_lines: DataFrame, rules: MakerRules) -> DataFrame:
    """Find texts that match rules for multiple makers, so classification depends on rule order."""
    makers = array_distinct(array_compact(transform("matches", rules.maker_of)))
    return (
        _with_rule_matches(raw_lines, rules)
        .select(
            _TEXT,
            sort_array(makers).alias("makers"),
            rules.maker_of(array_max("matches")).alias("winner"),
            "row_count",
            "vehicles",
        )
        .filter("size(makers) > 1")
    )


def rule_change_impact(
    raw_lines: DataFrame, rules: MakerRules, draft_rules: MakerRules
) -> DataFrame:
    """Aggregate the lines that draft rules would reclassify. A null maker means unclassified."""
    return (
        _with_old_and_new_makers(text_totals(raw_lines, _TEXT), rules, draft_rules)
        .groupBy("old_maker", "new_maker")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("vehicles").alias("vehicles"),
            F.count("*").alias("texts"),
            F.min(_TEXT).alias("example"),
        )
        .filter("old_maker IS DISTINCT FROM new_maker")
    )


def restatement_impact(
    raw_lines: DataFrame, census: Census, rules: MakerRules, revised_rules: MakerRules
) -> DataFrame:
    """Count the rows that revised rules would add, remove or reclassify in each snapshot."""

    def classify(texts: DataFrame) -> DataFrame:
        return _with_old_and_new_makers(
            with_standard_text(texts, _TEXT), rules, revised_rules
        ).drop(_TEXT)

    count_col = "quantidade_veiculos"
    lines = apply_per_distinct_value(
        source_cells(raw_lines.filter(has_non_null_cell(RAW_CELLS))),
        {_TEXT: classify, count_col: partial(with_number, cell=count_col)},
        census.spellings,
    )
    has_old_maker = isnotnull("old_maker")
    has_new_maker = isnotnull("new_maker")
    count = col(count_col)
    measures = {
        "gained_rows": count_if(has_new_maker & ~has_old_maker),
        "lost_rows": count_if(has_old_maker & ~has_new_maker),
        "moved_rows": count_if(col("old_maker") != col("new_maker")),
        "old_rows": count_if(has_old_maker),
        "new_rows": count_if(has_new_maker),
        "old_vehicles": sum_or_zero(when(has_old_maker, count)),
        "new_vehicles": sum_or_zero(when(has_new_maker, count)),
    }
    return (
        lines.filter(has_old_maker | has_new_maker)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(census.structure.filter("complete"), list(SNAPSHOT_KEY))
        .withColumn("restated", expr("gained_rows + lost_rows + moved_rows > 0"))
        .select(*SNAPSHOT_KEY, "restated", *measures)
    )


def suggest_rule_keywords(
    raw_lines: DataFrame, rules: MakerRules, max_suggestions: int = 10
) -> DataFrame:
    """Greedily select rule keywords, each covering the most remaining unclassified vehicles.

    A candidate has at least three letters and appears in no classified text, so a rule for it would
    not change existing classifications. Each iteration runs one aggregation over the uncovered
    texts and collects a single row.
    """
    uncovered = _candidate_words(raw_lines, rules)
    suggestions = []
    while len(suggestions) < max_suggestions:
        best = (
            uncovered.select(explode("words").alias("word"), "vehicles")
            .groupBy("word")
            .agg(F.count("*").alias("texts"), F.sum("vehicles").alias("vehicles"))
            .orderBy(desc("vehicles"), "word")
            .first()
        )
        if best is None:
            break
        suggestions.append({"pick": len(suggestions) + 1, **best.asDict()})
        uncovered = uncovered.filter(~array_contains("words", best.word))
    return raw_lines.sparkSession.range(1).select(
        inline(nested_literal(suggestions, _PICKS_SCHEMA))
    )


def _candidate_words(raw_lines: DataFrame, rules: MakerRules) -> DataFrame:
    """Return ``vehicles`` and the candidate ``words`` for each unclassified text."""
    # No rule can classify a line with null text, so exclude its vehicles.
    recoverable_count = when(isnotnull(_TEXT), col("qtd_veiculos"))
    texts = checkpoint(
        text_totals(
            raw_lines.withColumn("qtd_veiculos", recoverable_count), _TEXT
        ).select(
            _TEXT,
            "vehicles",
            rules.classify(col(_TEXT)).isNotNull().alias("classified"),
        )
    )
    tokens = texts.withColumn("word", explode(words(_TEXT, "[A-Z0-9_]"))).filter(
        col("word").rlike("^[A-Z]{3,}$")
    )
    classified_words = checkpoint(tokens.filter("classified").select("word").distinct())
    candidates = join_lookup(
        tokens.filter("NOT classified AND vehicles > 0"),
        classified_words,
        ["word"],
        "anti",
    )
    words_by_text = candidates.groupBy(_TEXT, "vehicles").agg(
        collect_list("word").alias("words")
    )
    return checkpoint(words_by_text.drop(_TEXT))


def _with_rule_matches(raw_lines: DataFrame, rules: MakerRules) -> DataFrame:
    return text_totals(raw_lines, _TEXT).withColumn(
        "matches", rules.matches(col(_TEXT))
    )


def _with_old_and_new_makers(
    texts: DataFrame, old_rules: MakerRules, new_rules: MakerRules
) -> DataFrame:
    text = col(_TEXT)
    return texts.withColumns(
        {"old_maker": old_rules.classify(text), "new_maker": new_rules.classify(text)}
    )
