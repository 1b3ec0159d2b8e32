import random

import pyarrow as pa
from pyspark.sql.functions import col, concat
from tokenizers import Tokenizer

from fleetcensus.llm import queries
from fleetcensus.llm.secret_rules import RULES, redact
from fleetcensus.llm.token_counts import apply_edits, build_trees
from fleetcensus.llm.tokenizing import Vocabulary
from fleetcensus.workspace import checkpoint
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_words,
    table,
    texts_by_id,
)

EDIT_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "text": pa.string()})
EDITED_DOCUMENTS_SCHEMA = DOCUMENTS_SCHEMA.append(
    pa.field("edits", pa.list_(EDIT_TYPE))
)
INSERTS = ["", " ", "\n\n", "'s", "x", "́", "é 😀", " ", " new words " * 90]


def make_token_counter(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def generate_random_edits(rng, text):
    edits, last_end = [], 0
    for start in sorted(rng.randint(0, len(text)) for _ in range(rng.randint(0, 12))):
        if start >= last_end:
            last_end = min(start + rng.choice([0, 1, 1, 2, 5, 400]), len(text))
            edits.append((start, last_end, rng.choice(INSERTS)))
    return edits


def apply_text_edits(text, edits):
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return text


def test_token_counts_stay_correct_across_successive_edits(
    spark, tokenizer_file, monkeypatch
):
    monkeypatch.setattr("fleetcensus.llm.token_counts.PRE_TOKENS_PER_LEAF", 2)
    vocabulary = Vocabulary.load(tokenizer_file)
    count_tokens = make_token_counter(vocabulary)
    rows = [
        (n, " é".join(generate_words(n, n))) for n in range(120)
    ] + make_edge_case_rows()
    texts, rng = texts_by_id(rows), random.Random(0)
    trees_df = checkpoint(build_trees(documents(spark, rows), vocabulary))
    assert dict(trees_df.select("doc_id", "n_tokens").collect()) == {
        doc_id: count_tokens(text) for doc_id, text in texts.items()
    }
    for _ in range(3):
        changes = [
            (doc_id, text, generate_random_edits(rng, text))
            for doc_id, text in texts.items()
        ]
        texts = {
            doc_id: apply_text_edits(text, edits) for doc_id, text, edits in changes
        }
        trees_df = checkpoint(
            apply_edits(
                trees_df, table(spark, changes, EDITED_DOCUMENTS_SCHEMA), vocabulary
            )
        )
        assert {
            doc_id: (row["text"], row["n_tokens"])
            for doc_id, row in collect_by_id(trees_df).items()
        } == {doc_id: (text, count_tokens(text)) for doc_id, text in texts.items()}


def test_reencodes_incrementally_and_handles_edge_case_edits(spark):
    vocabulary = queries.default_vocabulary()
    long_text = " ".join(generate_words(0, 50_000))
    stored_rows = [
        (1, long_text),
        (2, "abc def"),
        (3, "an older text"),
        (5, "as it was"),
        (6, None),
    ]
    malformed_edits = [(5, 99, "X"), (-4, 2, None), None, (None, 3, "no"), (1, 3, "Y")]
    malformed_edits += [(4, None, "1"), (4, 0, "2")]
    changes = [
        (1, long_text, [(150_000, 150_003, "changed")]),
        (2, "abc def", malformed_edits),
        (3, "a newer text", []),
        (4, "without a tree", [(0, 7, "with")]),
        (5, "as it was", None),
        (5, "as it was", None),
        (6, None, [(0, 0, "first words")]),
        (None, "no id", []),
    ]
    trees_df = build_trees(documents(spark, stored_rows), vocabulary)
    result = collect_by_id(
        apply_edits(
            trees_df.union(trees_df),
            table(spark, changes, EDITED_DOCUMENTS_SCHEMA),
            vocabulary,
        )
    )
    count_tokens = make_token_counter(vocabulary)
    assert all(row["n_tokens"] == count_tokens(row["text"]) for row in result.values())
    assert 0 < result.pop(1)["reencoded_chars"] < 500
    assert {
        doc_id: (row["text"], row["reencoded_chars"]) for doc_id, row in result.items()
    } == {
        2: ("Y 12dX", 6),
        3: ("a newer text", 12),
        4: ("with a tree", 11),
        5: ("as it was", 0),
        6: ("first words", 11),
    }


def test_handles_empty_input(spark):
    trees_df = build_trees(documents(spark, []), queries.default_vocabulary())
    assert trees_df.isEmpty()
    assert apply_edits(
        trees_df,
        table(spark, [], EDITED_DOCUMENTS_SCHEMA),
        queries.default_vocabulary(),
    ).isEmpty()


def test_sample_matches_reference_tokenizer(spark, sample, sample_texts):
    count_tokens = make_token_counter(queries.default_vocabulary())
    text_col = col("text")
    redacted_col = redact(text_col, concat(*(rule.spans(text_col) for rule in RULES)))
    corpus_df = queries.read_table(spark, sample, "documents")
    redacted_texts = dict(corpus_df.select("doc_id", redacted_col).collect())
    result = collect_by_id(queries.token_counts_after_redaction(spark, sample))
    assert result.keys() == sample_texts.keys() and redacted_texts != sample_texts
    for doc_id, row in result.items():
        is_edited = redacted_texts[doc_id] != sample_texts[doc_id]
        assert row["n_tokens"] == count_tokens(sample_texts[doc_id])
        assert row["n_tokens_redacted"] == (
            count_tokens(redacted_texts[doc_id]) if is_edited else row["n_tokens"]
        )
        assert (row["reencoded_chars"] > 0) == is_edited
