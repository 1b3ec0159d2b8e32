"""Text cleaning functions. All of them propagate nulls unless documented otherwise."""

import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    encode,
    java_method,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    try_validate_utf8,
    when,
)

# Placeholder for missing text values in Silver.
MISSING_TEXT = "NAN"

# Unicode whitespace and the separators U+001C to U+001F. U+3000 is the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Word characters are letters, digits and the underscore. Java's own \b also counts marks and
# differs between releases, so the boundary is defined explicitly. U+10000 is already a letter;
# including it makes Java's lookbehind use code points instead of UTF-16 code units.
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"
WORD_BOUNDARY = "(?:(?<={0})(?!{0})|(?<!{0})(?={0}))".format(WORD_CHARACTER)


def fill_missing_text(text: Column | str) -> Column:
    """Replace null with the ``MISSING_TEXT`` placeholder."""
    return coalesce(text, lit(MISSING_TEXT))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Strip the text and collapse consecutive whitespace to a single space."""
    return trim(regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def standardize(text: Column | str) -> Column:
    """Strip, upper-case, decompose by NFKD and drop combining marks, in that order.

    Spark has no normalisation function, so the decomposition calls the ICU library that ships
    with it. ASCII text skips that step. Spark does not allow such a call inside an aggregate
    function or a join condition: select the result as a column first.
    """
    upper = F.upper(strip(text))
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), upper, lit(True)
    )
    unaccented = regexp_replace(decomposed, _combining_mark_pattern(), "")
    return when(_has_non_ascii(text), unaccented).otherwise(upper)


def repair_encoding(text: Column) -> Column:
    """Repair one level of mojibake (UTF-8 decoded as Latin-1), leaving other text unchanged."""
    may_be_mojibake = _has_non_ascii(text) & text.rlike(r"\A[\x00-\xFF]*+\z")
    decoded = try_validate_utf8(encode(text, "ISO-8859-1").cast("string"))
    return coalesce(when(may_be_mojibake, decoded), text)


def words(text: Column | str, char_class: str = WORD_CHARACTER) -> Column:
    """Tokenise text into distinct words, each a maximal run of ``char_class``."""
    return array_distinct(regexp_extract_all(text, lit(f"{char_class}+"), 0))


def remove_word(text: Column | str, word: Column | str) -> Column:
    """Remove each literal occurrence of ``word`` that has a word boundary on both sides."""
    escaped = replace(word, lit(r"\E"), lit(r"\E\\E\Q"))
    pattern = concat(lit(rf"{WORD_BOUNDARY}\Q"), escaped, lit(rf"\E{WORD_BOUNDARY}"))
    return regexp_replace(text, pattern, lit(""))


def _has_non_ascii(text: Column | str) -> Column:
    return octet_length(text) > length(text)


@cache
def _combining_mark_pattern() -> str:
    """Build a regex matching characters with a non-zero combining class."""
    runs = groupby(
        range(0x20000), key=lambda codepoint: unicodedata.combining(chr(codepoint)) > 0
    )
    spans = [list(codepoints) for is_mark, codepoints in runs if is_mark]
    latin_range, *other_ranges = [
        rf"\x{{{span[0]:X}}}-\x{{{span[-1]:X}}}" for span in spans
    ]
    # Java checks character class ranges in order, so short-circuit plain letters and Latin accents.
    return rf"(?=[^\x00-\xFF])(?:[{latin_range}]|[{''.join(other_ranges)}])"
