import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample):
    table = pq.read_table(f"{sample}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture
def in_small_pieces(monkeypatch):
    """Lower size limits so a small corpus uses many chunks, hubs and buckets, like a large one."""
    monkeypatch.setattr("fleetcensus.llm.parcels.DIRECT_BUCKETS", 2)
    monkeypatch.setattr("fleetcensus.llm.words.CHUNK_BYTES", 3000)
    monkeypatch.setattr("fleetcensus.llm.parcels.TEXT_BYTES_PER_BUCKET", 30_000)
