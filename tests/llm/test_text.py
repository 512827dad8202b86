"""Tests for chunked word and n-gram extraction."""

from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatcast.llm import text
from seatcast.llm.ngrams import NgramHasher
from seatcast.llm.text import Words
from tests.llm.support import measure_peak_memory, generate_text

NGRAMS = NgramHasher(sizes=(1, 3, 6), bits=16)


def extract_features(texts: pa.Array) -> list[list[int]]:
    words = Words.of(texts)
    arrays = words.hashes, words.lengths, words.offsets, *NGRAMS.counted(texts)
    return [array.tolist() for array in arrays]


@settings(deadline=None)
@given(
    st.lists(st.text("aB語é1 ,\n", max_size=60), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_chunking_does_not_change_words_or_ngrams(texts, chunk_bytes):
    encoded = pa.array([b"left out", *(doc.encode() for doc in texts)])[1:]
    expected = extract_features(encoded)
    with patch.object(text, "CHUNK_BYTES", chunk_bytes):
        assert extract_features(encoded) == expected
        assert Words.of(encoded).counts.tolist() == [len(doc.split()) for doc in texts]


@pytest.mark.parametrize("work", [Words.of, NGRAMS.counted])
def test_peak_memory_is_bounded_for_long_text(work):
    texts = pa.array([f"{generate_text(10_000, 0)} ".encode() * 50])
    assert measure_peak_memory(lambda: work(texts)) < 6 * texts.nbytes
