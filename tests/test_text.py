"""Test text cleaning, number parsing and maker rules against pure-Python reference implementations."""

import random
import sys
import unicodedata

import pytest
from pyspark.sql.functions import array, col, lit

from fleetcensus.errors import DimensionError
from fleetcensus.functions import months
from fleetcensus.functions.numbers import parse_number
from fleetcensus.functions.text import fill_missing_text, repair_encoding, standardize
from fleetcensus.operators.makers import MakerRules, model_name
from fleetcensus.plans import cleaning
from fleetcensus.schemas import MAKER_RULES
from tests import awkward, brute_force
from tests.support import assert_same_rows, create_df, load, collect_rows, utc


def assert_agrees(spark, texts, expression, reference_fn):
    df = create_df(spark, [(text,) for text in texts], {"text": "string"})
    assert_same_rows(
        df.select("text", expression), [(text, reference_fn(text)) for text in texts]
    )


def generate_random_texts(fragments, count=5000):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=i % 8)) for i in range(count)]


def test_standardize_matches_reference_on_unicode_characters(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    # Python and the JVM may use different Unicode versions. Unicode 3.2 characters behave the same
    # in later versions, except for those that have since gained an uppercase mapping.
    texts = [
        f"{char}a{char}"
        for char in characters
        if unicodedata.ucd_3_2_0.category(char) not in ("Cn", "Co", "Cs")
        and char not in "ƛɤ"
    ]
    assert_agrees(
        spark,
        [*texts, None],
        standardize(fill_missing_text("text")),
        brute_force.standardize,
    )


def test_standardize_examples(spark):
    examples = {
        "Nº": "No",
        "d´oeste": "D OESTE",
        "ß": "SS",
        "\ta\xa0": "A",
        "ł": "Ł",
        None: None,
    }
    assert_agrees(spark, examples, standardize("text"), examples.get)


def test_repair_encoding_matches_reference_on_random_bytes(spark):
    # Synthetic mojibake: valid, truncated, overlong and surrogate UTF-8 sequences decoded as Latin-1.
    valid_sequences = [
        char.encode().decode("latin-1") for char in ("ã", "Ł", "–", "😀", "Ã£", "�")
    ]
    fragments = [
        *valid_sequences,
        "a",
        " ",
        "ã",
        "Ł",
        "\xc3",
        "\xa3",
        "\xc0\x80",
        "\xed\xa0\x80",
        "\xf4\x90",
    ]
    texts = [*generate_random_texts(fragments), None]
    assert_agrees(spark, texts, repair_encoding(col("text")), brute_force.repair)


def test_repair_encoding_query(spark, folder):
    expected = []
    for row in load(folder, "fleet_bronze"):
        values = [row["uf"], row["municipio"], row["marca_modelo"]]
        repaired = [brute_force.repair(value) for value in values]
        repaired_count = sum(old != new for old, new in zip(values, repaired))
        expected.append((row["row_id"], *repaired, repaired_count))
    assert_same_rows(cleaning.repair_encoding(spark, folder), expected)


def test_parse_number_matches_reference_on_random_text(spark):
    texts = generate_random_texts([*"0199.+-eEdf, \n²٣ᵉ", "inf", "NaN", "0x"], 20_000)
    assert_agrees(spark, [*texts, None], parse_number(col("text")), brute_force.number)


@pytest.mark.parametrize(
    "rules",
    [
        awkward.RULES,
        [],
        [(0, None, "A")],
        [(0, "ZUR", "ZUR"), (1, "Ł", "Ł"), (2, "𐐀", "𐐀")],
        [(0, "", "ZUR"), (1, r"\.ZUR", "."), (2, r"(Q)\1|_\w", r"\E"), (3, "7.7", "")],
    ],
)
def test_maker_and_model_match_reference_on_random_text(spark, rules):
    fragments = [
        *"  /._7Ł𐐀‿️\x85\x1fQ",
        "ZUR",
        "OBT",
        "TVQ",
        "TORVIQ",
        "D.R.Q",
        "SUCATA",
        r"\E",
    ]
    texts = generate_random_texts(fragments)
    maker = MakerRules.load(create_df(spark, rules, MAKER_RULES)).classify(col("text"))

    def get_expected_maker_and_model(text):
        expected_maker = brute_force.maker(text, rules)
        return [
            expected_maker,
            (
                None
                if expected_maker is None
                else brute_force.derive_model(text, expected_maker)
            ),
        ]

    assert_agrees(
        spark,
        texts,
        array(maker, model_name("text", maker)),
        get_expected_maker_and_model,
    )


@pytest.mark.parametrize(
    "pattern",
    [
        "ZU{,2}R",
        "(?P<a>Z)(?P=a)",
        "Z[[]R",
        "A[B&&C]D",
        "Z[]R]",
        r"Z[^]\w]R",
        r"Z\[[\b&]",
        "Z{,}R",
    ],
)
@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_patterns_follow_python_regex_semantics(spark, pattern):
    rules = [(1, pattern, "ZUR")]
    texts = generate_random_texts([*"ZZZUUR[]&\b  ", "ABD", "A&D", "Z[R"])
    maker = MakerRules.load(create_df(spark, rules, MAKER_RULES)).classify(col("text"))
    assert any(brute_force.maker(text, rules) for text in texts)
    assert_agrees(spark, texts, maker, lambda text: brute_force.maker(text, rules))


def test_classify_handles_large_rule_set(spark):
    rules = [(order, f"M{order // 25}", f"MAKER {order}") for order in range(50_001)]
    maker = MakerRules.load(create_df(spark, rules, MAKER_RULES)).classify(col("text"))
    expected = {"M0/X": "MAKER 24", "M2000 M3": "MAKER 50000", "M2001": None}
    assert_agrees(spark, list(expected), maker, expected.get)


@pytest.mark.parametrize("pattern", ["(OPEN", "(A)?(?(1)B|C)"])
def test_invalid_or_unsupported_pattern_raises_with_rule_number(spark, pattern):
    with pytest.raises(DimensionError, match="rule 7"):
        MakerRules.load(
            create_df(spark, [(1, "ZUR", "ZUR"), (7, pattern, "X")], MAKER_RULES)
        )


def test_month_arithmetic(spark):
    december = lit(202312)
    result_df = create_df(
        spark, [(utc("2024-12-31T23:59"),)], {"instant": "timestamp"}
    ).select(
        months.add_months(december, 1),
        months.add_months(december, -12),
        months.months_between(december, lit(202403)),
        months.utc_month("instant"),
    )
    assert collect_rows(result_df) == [(202401, 202212, 3, 202412)]
