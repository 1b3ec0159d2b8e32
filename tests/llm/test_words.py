import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetcensus.llm.words import Words, rolling_hashes
from tests.llm.support import words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB é😀\x00\t\n\x0b ", max_size=90), min_size=1
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_match_reference_regex_and_hash_without_collisions(texts):
    parsed = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    spans = zip(parsed.starts, parsed.ends)
    decoded_words = [parsed.data[start:end].tobytes().decode() for start, end in spans]
    assert decoded_words == [word for text in texts for word in words(text)]
    assert parsed.counts.tolist() == [len(words(text)) for text in texts]
    hashes = parsed.hashes().tolist()
    assert (
        len(set(decoded_words))
        == len(set(hashes))
        == len(set(zip(decoded_words, hashes)))
    )


def test_hash_depends_on_every_byte_of_long_words():
    variants = [
        "a" * pos + "b" + "a" * (size - pos)
        for size in range(80)
        for pos in range(size)
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


def test_only_ascii_letters_are_lowercased():
    assert Words.of(pa.array(["@AZ[É"]), lower=True).data.tobytes().decode() == "@az[É"


def test_rolling_hashes_are_position_independent():
    doc_words = np.random.default_rng(0).choice(["a", "b"], 3000).tolist()
    hashes = rolling_hashes(
        Words.of(pa.array([" ".join(doc_words)])).hashes(), np.arange(2990), 11
    )
    windows = [tuple(doc_words[start : start + 11]) for start in range(2990)]
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))
