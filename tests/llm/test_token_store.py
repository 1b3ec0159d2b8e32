import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from fleetcensus.llm import queries, token_store, tokenizing
from fleetcensus.llm.perfect_hash import PerfectHash
from fleetcensus.llm.token_store import TokenStore
from fleetcensus.llm.tokenizing import Encoder, Vocabulary
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_words,
    texts_by_id,
)

FRAGMENTS = [*"ab1Σİ'. \t\n\r\x0b\x1c\x85 ́   　😀", "'s", "<|endoftext|>"]


def expected_ids(tokenizer_file, texts, eos_id):
    encode = Tokenizer.from_file(tokenizer_file).encode
    sorted_docs = sorted(texts.items())
    return {
        doc_id: [*encode(text, add_special_tokens=False).ids, eos_id]
        for doc_id, text in sorted_docs
    }


def test_pre_token_encoding_matches_full_text_encoding(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PRE_TOKENS", 200)
    encoder = Encoder(Vocabulary.load(tokenizer_file).definition)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
        )
    )
    def check_encoding(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert encoded.tokens_per_text().tolist() == [len(ids) for ids in expected]
        assert encoded.ids().tolist() == [token for ids in expected for token in ids]

    check_encoding()


def test_rejects_tokenizer_with_prepend_normalizer(tokenizer_file, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.normalizer = normalizers.Prepend("#")
    tokenizer.save(str(tmp_path / "marking.json"))
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.load(tmp_path / "marking.json")


@pytest.mark.parametrize("count", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count) * 2**40 - 5
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.read(io.BytesIO(serialized)).slots(keys)) == list(
        range(count)
    )
    assert 8 * len(serialized) <= 4 * count + 1024


def test_documents_round_trip_through_store(
    spark, tokenizer_file, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetcensus.llm.token_store.KEYS_PER_INDEX_PART", 50)
    rows = [
        (n**7, " ".join(generate_words(n, n))) for n in range(200)
    ] + make_edge_case_rows()
    expected = expected_ids(tokenizer_file, texts_by_id(rows), 1)
    store_dir = str(tmp_path / "store")
    TokenStore.write(
        documents(spark, rows), Vocabulary.load(tokenizer_file), store_dir, 1, 50_000
    )

    shards = sorted(Path(store_dir, "shards").iterdir())
    payload = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 4 and payload.tolist() == [
        n for ids in expected.values() for n in ids
    ]

    store = TokenStore.open(store_dir)
    unknown_rows = [(n**7 + 3, None) for n in range(200)]
    fetched = collect_by_id(store.read(documents(spark, rows + unknown_rows)))
    assert {
        doc_id: list(np.frombuffer(row["ids"], "<u4"))
        for doc_id, row in fetched.items()
    } == expected
    start_offsets = [0, *accumulate(map(len, expected.values()))][:-1]
    assert [fetched[doc_id]["start"] for doc_id in expected] == start_offsets
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(store.get(doc_id) is None for doc_id, _ in unknown_rows)


def test_write_handles_32_bit_ids_and_empty_input_and_rejects_existing_store(
    spark, tmp_path
):
    vocabulary = queries.default_vocabulary()
    single_doc_df = documents(spark, [(5, None)])
    assert TokenStore.write(single_doc_df, vocabulary, f"{tmp_path}/wide", 70_000).get(
        5
    ).tolist() == [70_000]
    empty_store = TokenStore.write(
        documents(spark, []), vocabulary, f"file://{tmp_path}/empty", 1
    )
    assert empty_store.get(5) is None and empty_store.read(single_doc_df).isEmpty()
    with pytest.raises(FileExistsError):
        TokenStore.write(single_doc_df, vocabulary, f"{tmp_path}/wide", 1)


def test_interrupted_retry_leaves_shards_unchanged(spark, tmp_path):
    store_dir = tmp_path / "store"
    TokenStore.write(
        documents(spark, [(5, "a b")]), queries.default_vocabulary(), str(store_dir), 1
    )

    def read_shards():
        return {
            path.name: path.read_bytes() for path in (store_dir / "shards").iterdir()
        }

    original_shards = read_shards()
    with pytest.raises(InterruptedError):
        with token_store._atomic_write(
            str(store_dir), f"shards/{min(original_shards)}"
        ) as sink:
            sink.write(b"half")
            raise InterruptedError
    assert read_shards() == original_shards


def test_sample_matches_reference_tokenizer(spark, sample, sample_texts):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    expected, start = {}, 0
    for doc_id, ids in expected_ids(tokenizer_file, sample_texts, 1).items():
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        expected[doc_id] = {"start": start, "n_tokens": len(ids), "ids_crc32": checksum}
        start += len(ids)
    assert collect_by_id(queries.token_shards(spark, sample)) == expected
