"""Credential detection rules, and Spark expressions that locate and redact their matches."""

import hashlib
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

PLACEHOLDER = "[REDACTED]"

_SUM_BLOCK = 128


@dataclass(frozen=True)
class Rule:
    """A detection rule defined by a Java regular expression that never matches the empty string.

    Matches are leftmost and non-overlapping. Those whose capture ``group`` is shorter than
    ``min_length`` are filtered out afterwards. ``hint`` is a literal substring of every match,
    used as a cheap pre-filter.
    """

    kind: str
    pattern: str
    hint: str = ""
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> int:
        """A hash of the rule definition, so any change produces a new version."""
        digest = hashlib.sha256(repr(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], signed=True)

    def spans(self, text: Column) -> Column:
        """Return the ``start`` and exclusive ``end`` of each full match, in code points."""
        pattern = lit(self.pattern)

        def get_lengths(strings: Column) -> Column:
            return transform(strings, lambda s: F.length(s))

        def compute_spans(match_lengths: Column) -> Column:
            gaps = F.slice(
                get_lengths(split(text, self.pattern)), 1, F.size(match_lengths)
            )
            ends = _running_totals(
                zip_with(gaps, match_lengths, lambda gap, length: gap + length)
            )
            return zip_with(
                ends, match_lengths, lambda end, length: _span(end - length, end)
            )

        spans = _let(get_lengths(regexp_extract_all(text, pattern, 0)), compute_spans)
        if self.min_length:
            group_lengths = get_lengths(regexp_extract_all(text, pattern, self.group))
            spans = array_compact(
                zip_with(
                    spans,
                    group_lengths,
                    lambda span, size: when(size >= self.min_length, span),
                )
            )
        has_match = text.contains(self.hint) & text.rlike(self.pattern)
        return when(has_match, spans).otherwise(array())


BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# A private key body may contain header lines and JSON-escaped line breaks. If the END line is
# missing, the match extends through the last full line of Base64.
_KEY_OPENING = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_TERMINATED_KEY_BODY = (
    r"(?:[\w\s+/=\\:,.()@<>]++|-(?!----))*+-----END [A-Z ]{0,37}-----"
)
_TRUNCATED_KEY_BODY = r"(?:(?:\s|\\[rn])++[A-Za-z0-9+/=]{40,}+)++"

# The base rules plus rules for the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        f"{_KEY_OPENING}(?:{_TERMINATED_KEY_BODY}|{_TRUNCATED_KEY_BODY})",
        hint="-----BEGIN ",
    ),
    Rule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", hint=".eyJ"
    ),
    Rule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)", hint="://"),
)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are overlapping or adjacent."""

    def merge(bounds: Column) -> Column:
        # With starts and ends sorted independently, a gap exists where an end precedes the next start.
        all_starts, all_ends = bounds[0], bounds[1]
        starts = F.filter(
            all_starts, lambda start, i: (i == 0) | (start > get(all_ends, i - 1))
        )
        ends = F.filter(
            all_ends, lambda end, i: coalesce(end < get(all_starts, i + 1), lit(True))
        )
        return zip_with(starts, ends, _span)

    bounds = _let(
        spans, lambda arr: array(sort_array(arr["start"]), sort_array(arr["end"]))
    )
    return _let(bounds, merge)


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each group of overlapping or adjacent ``spans`` with a single placeholder."""

    def get_gaps(merged: Column) -> Column:
        starts = array_prepend(merged["end"], 0)
        return zip_with(starts, array_append(merged["start"], F.length(text)), _span)

    def build_redacted_text(characters: Column) -> Column:
        def slice_text(gap: Column) -> Column:
            length = gap["end"] - gap["start"]
            return array_join(F.slice(characters, gap["start"] + 1, length), "")

        return array_join(
            transform(_let(merge_spans(spans), get_gaps), slice_text), placeholder
        )

    # Slice a character array, because substring rescans the text from the start on every call.
    return when(
        F.size(spans) > 0, _let(split(text, ""), build_redacted_text)
    ).otherwise(text)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; in a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def _running_totals(values: Column) -> Column:
    """Compute an array's cumulative sum in blocks, since each fold step copies the accumulator."""

    def cumsum_from(initial: Column, increments: Column) -> Column:
        return aggregate(
            increments,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(arr: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(arr), lit(1)), lit(_SUM_BLOCK))
        return transform(starts, lambda start: F.slice(arr, start, _SUM_BLOCK))

    def cumsum_blocks(blocks: Column) -> Column:
        sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
        )
        offsets = F.slice(cumsum_from(lit(0), sums), 1, F.size(blocks))
        block_cumsums = zip_with(offsets, blocks, cumsum_from)
        return flatten(
            transform(block_cumsums, lambda cumsum: F.slice(cumsum, 2, _SUM_BLOCK))
        )

    return _let(_let(values, split_into_blocks), cumsum_blocks)
