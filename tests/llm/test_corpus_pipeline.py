from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import make_edge_case_rows, table, words
from tests.support import load

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_root, name):
    folder = str(data_root / "sf0.001")
    secret = "password=madeup123"  # Fake credential for this test.
    rows = [
        (*row, None, None, None)
        for row in [*make_edge_case_rows(), (None, secret), (1, secret), (1, secret)]
    ]
    docs = table(spark, rows, CORPUS_SCHEMA)
    result = STAGES[name](spark, docs, folder)
    output_ids = Counter(row.doc_id for row in result.collect())
    input_ids = Counter(row[0] for row in rows)
    if name == "best_fit_packing":
        assert output_ids == input_ids + Counter({-6: 29})
    else:
        assert result.dtypes == docs.dtypes
    if name == "quality_classifier":
        assert output_ids <= input_ids
    if name == "ngram_jaccard_join":
        assert output_ids == Counter(input_ids.keys() - {None})
    if name == "secret_scan":
        assert (
            output_ids == input_ids
            and result.filter("text = '[REDACTED]' AND n_chars = 10").count() == 3
        )
    if name == "source_mixing":
        assert (
            output_ids.keys() == input_ids.keys() - {None}
            and max(output_ids.values()) == 2
        )
    assert STAGES[name](spark, table(spark, [], CORPUS_SCHEMA), folder).isEmpty()
