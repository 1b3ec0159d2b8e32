"""Ordered pattern rules that classify free-text "maker/model" values by maker."""

import re
import warnings
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    concat,
    flatten,
    get,
    transform,
    translate,
    when,
)

from fleetcensus.errors import DimensionError
from fleetcensus.functions.literals import nested_literal
from fleetcensus.functions.text import (
    WORD_BOUNDARY,
    WORD_CHARACTER,
    remove_word,
    collapse_whitespace,
    words,
)
from fleetcensus.schemas import MAKER_RULES

# Flags and token translations that give a Java regex the same semantics as a Python one.
_JAVA_FLAGS = "(?Ud)"
_JAVA_TRANSLATIONS = {
    r"\w": WORD_CHARACTER,
    r"\W": f"[^{WORD_CHARACTER}]",
    r"\b": WORD_BOUNDARY,
    r"\Z": r"\z",
    "(?P<": "(?<",
    "{,": "{0,",
}
_JAVA_TRANSLATIONS_IN_CLASS = {
    **_JAVA_TRANSLATIONS,
    r"\b": r"\x08",
    "[": r"\[",
    "]": r"\]",
    "&": r"\&",
}

# An escape, character class, named group or back-reference, or a quantifier with no lower bound.
_REGEX_DIALECT_TOKENS = re.compile(
    r"\\.|\[(?P<members>\^?+\]?+(?:\\.|[^\]\\])*)\]|\(\?P<|\(\?P=(?P<name>\w+)\)|\{,(?=\d*\})"
)


class Rule(NamedTuple):
    """One row of the rule table. A null pattern never matches; a null maker means unclassified."""

    order: int
    pattern: str | None
    maker: str | None

    @property
    def is_expression(self) -> bool:
        """Whether the pattern is a regex rather than a single plain word."""
        return self.pattern is not None and not re.fullmatch(r"\w+", self.pattern)


@dataclass(frozen=True)
class MakerRules:
    r"""Rules in ascending order; the last matching rule takes precedence.

    A rule matches if ``\bP\b`` occurs in the text, with the pattern ``P`` inserted verbatim, so
    in ``A|B`` each boundary binds to one branch. Patterns use Python syntax and run in the
    JVM. Column expressions refer to a rule by its index in this list.
    """

    rules: tuple[Rule, ...]

    @classmethod
    def load(cls, rules_df: DataFrame) -> "MakerRules":
        """Load and validate a rule table, so that a job fails fast on an invalid pattern.

        The rules are hand-edited configuration, so they are collected and compiled into the plan.
        """
        rules = sorted(
            map(Rule._make, rules_df.select(*MAKER_RULES).collect()),
            key=lambda r: r.order,
        )
        compile_in_java = rules_df.sparkSession._jvm.java.util.regex.Pattern.compile
        for rule in filter(lambda rule: rule.is_expression, rules):
            try:
                with warnings.catch_warnings(action="ignore", category=FutureWarning):
                    re.compile(rule.pattern)
                compile_in_java(to_java_pattern(rule.pattern))
            except (re.error, IllegalArgumentException) as error:
                raise DimensionError(
                    f"maker rule {rule.order} is invalid: {error}"
                ) from error
        return cls(tuple(rules))

    def matches(self, text: Column) -> Column:
        """Return the indexes of all rules that match the standardised text.

        Most rules are plain words. Those are matched by tokenising the text once and looking up
        each word, so only regex rules need a separate search each.
        """
        indexes_by_word = defaultdict(list)
        regex_matches = []
        for index, rule in enumerate(self.rules):
            if rule.is_expression:
                regex_matches.append(when(_matches_pattern(text, rule.pattern), index))
            elif rule.pattern is not None:
                indexes_by_word[rule.pattern].append(index)

        index_map = nested_literal(indexes_by_word, "map<string, array<int>>")
        matched_words = F.filter(
            words(text), lambda word: word.isin(list(indexes_by_word))
        )
        return concat(
            flatten(transform(matched_words, lambda word: index_map[word])),
            array_compact(array(*regex_matches).cast("array<int>")),
        )

    def winner(self, text: Column) -> Column:
        """Return the index of the last rule that matches, or null."""
        return when(text.isNotNull(), array_max(self.matches(text)))

    def order_of(self, index: Column) -> Column:
        """Return the ``rule_order`` of the rule at an index."""
        return get(
            nested_literal([rule.order for rule in self.rules], "array<bigint>"), index
        )

    def maker_of(self, index: Column) -> Column:
        """Return the maker assigned by the rule at an index."""
        return get(
            nested_literal([rule.maker for rule in self.rules], "array<string>"), index
        )

    def classify(self, text: Column) -> Column:
        """Return the maker for the standardised text, or null if it is unclassified."""
        return self.maker_of(self.winner(text))


def model_name(text: Column | str, maker: Column | str) -> Column:
    """Derive the model by removing the canonical maker, not the alias that matched."""
    return collapse_whitespace(translate(remove_word(text, maker), "/", " "))


def to_java_pattern(pattern: str) -> str:
    """Translate a Python regex to the Java syntax that Spark uses."""
    return _JAVA_FLAGS + _REGEX_DIALECT_TOKENS.sub(_translate_regex_token, pattern)


def _translate_regex_token(part: re.Match) -> str:
    if part["name"]:
        return rf"\k<{part['name']}>"
    if part["members"]:
        members = re.findall(r"\\?.", part["members"], re.DOTALL)
        return f"[{''.join(_JAVA_TRANSLATIONS_IN_CLASS.get(member, member) for member in members)}]"
    return _JAVA_TRANSLATIONS.get(part[0], part[0])


def _matches_pattern(text: Column, pattern: str) -> Column:
    # Prefilter without word boundaries, which rejects most values much faster.
    return text.rlike(to_java_pattern(pattern)) & text.rlike(
        to_java_pattern(rf"\b{pattern}\b")
    )
