"""Round-trip tests for Simple-8b encoding, token files and corpus export."""

import os
import struct
import zlib
from itertools import accumulate
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seatcast.llm import jobs, simple8b, token_files, tokenizing
from seatcast.llm.token_files import read_tokens, write_tokens
from seatcast.llm.token_format import TokenReader, TokenWriter
from seatcast.llm.tokenizing import Encoder, Vocabulary
from tests.llm.support import generate_text, with_conflicting_columns

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 400)), max_size=12)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's 42°C,\tΟΔΟΣ é ́",
    "<|endoftext|> a\0b 漢字 🙂",
]


def definition(filename: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def reference_encode_block(values: list[int]) -> list[int]:
    """Encode one block word by word, greedily using the densest selector the next values fill."""
    words = []
    layouts = list(
        enumerate(
            zip(simple8b.SELECTOR_COUNTS.tolist(), simple8b.SELECTOR_WIDTHS.tolist())
        )
    )
    while values:
        if values[0] >> 60:
            words.append(values[0] >> 60)
            values[0] %= 1 << 60
        for selector, (count, bits) in layouts[1:]:
            if len(values) >= count and max(values[:count]) < 1 << bits:
                fields = (
                    value << position * bits
                    for position, value in enumerate(values[:count])
                )
                words.append(selector << 60 | sum(fields))
                values = values[count:]
                break
    return words


@settings(deadline=None, max_examples=60)
@given(RUNS)
def test_simple8b_matches_greedy_reference_and_round_trips(runs):
    rng = np.random.default_rng(0)
    runs = [rng.integers(0, 1 << bits, count, np.uint64) for bits, count in runs]
    values = np.concatenate([np.empty(0, np.uint64), *runs])
    words, offsets = simple8b.encode(values)
    blocks = [
        reference_encode_block(values[n : n + 1024].tolist())
        for n in range(0, len(values), 1024)
    ]
    assert words.tolist() == sum(blocks, [])
    assert offsets.tolist() == list(accumulate(map(len, blocks), initial=0))
    assert simple8b.decode(words).tolist() == values.tolist()


@pytest.fixture(scope="module")
def small_file():
    """Return the token IDs and bytes of a token file whose document IDs need escape words."""
    ids = np.random.default_rng(0).integers(0, 1 << 32, 5000, np.uint32) >> np.uint32(7)
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream)
    writer.add(pa.array([-(1 << 63), 7]), np.array([1, 1500]), ids[:1501])
    writer.add(pa.array([(1 << 63) - 1, None]), np.array([3498, 1]), ids[1501:])
    writer.finish()
    return ids, stream.getvalue().to_pybytes()


def test_reader_supports_random_access_via_block_offsets(small_file):
    ids, content = small_file
    reader = TokenReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [-(1 << 63), 7, (1 << 63) - 1, None]
    assert reader.starts.tolist() == [0, 1, 1501, 4999, 5000]
    for start, end in [(0, 5000), (0, 0), (1023, 1025), (1024, 2048), (4999, 5000)]:
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()


def test_corruption_is_detected_and_other_blocks_stay_readable(small_file):
    ids, content = small_file

    def corrupt_byte(offset: int) -> pa.BufferReader:
        """Return the file with one byte deliberately corrupted."""
        return pa.BufferReader(
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )

    assert TokenReader(corrupt_byte(9)).ids(1024, 5000).tolist() == ids[1024:].tolist()
    for file in (
        corrupt_byte(9),
        corrupt_byte(-50),
        pa.BufferReader(content[:-8]),
        pa.BufferReader(b""),
    ):
        with pytest.raises(ValueError, match="token file"):
            TokenReader(file).ids(0, 10)


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    encoder = Encoder(Vocabulary.load(definition(), 2, by_words=True))
    tokenizer = Tokenizer.from_file(definition())
    alphabet = st.characters(codec="utf-8") | st.characters(
        categories=["L"], max_codepoint=0x530
    )
    alphabet |= st.sampled_from(" \t\n\x0b\x1c\xa0'sSJa.,!Σ́")

    @settings(deadline=None, max_examples=200)
    @given(st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(alphabet), min_size=1))
    def check_encoding(texts):
        lengths, ids = encoder.documents(pa.array(["skipped", *texts])[1:])
        expected = [reference_token_ids(tokenizer, text) for text in texts]
        assert (lengths.tolist(), ids.tolist()) == (
            list(map(len, expected)),
            sum(expected, []),
        )

    check_encoding()
    punctuated = (
        f"a{char}{mark}s {char}{mark}\u0338"
        for char in map(chr, range(256))
        for mark in punctuation
    )
    check_encoding.hypothesis.inner_test([" ".join(punctuated)])
    check_encoding.hypothesis.inner_test(
        [" ".join(f"{char} {char}{char}e e{char}" for char in map(chr, range(0x600)))]
    )


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.load(definition("byte_bpe_50k.json"), 2, by_words=True)


def test_job_exports_documents_in_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(60_000, "long"),
        "z" * 30_000,
        *(generate_text(n, n) for n in range(60)),
    ]
    rows = list(zip(range(-30, 999, 7), texts))
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(definition())
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = reference_token_ids(tokenizer, text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert (
        sorted(jobs.export_token_ids(spark, tmp_path, tmp_path).collect()) == expected
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("tokens/*.s8b")) < 3 * start
    )


def test_handles_duplicates_null_ids_column_conflicts_and_orphaned_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "_TEXT_BYTES_AT_ONCE", 100)
    rows = [(1, "same text")] * 90 + [
        (1, "other text"),
        (0, None),
        (None, " last  one\n"),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    docs = with_conflicting_columns(docs, "id", "part", "serial", "start", "file")
    vocabulary = Vocabulary.load(definition("byte_bpe_50k.json"), end_id=2)
    index = write_tokens(docs, tmp_path, vocabulary, file_tokens=20).collect()
    assert len(index) > 4 and max(row.n_documents for row in index) < 20
    (tmp_path / "tokens-000000-0000-lost.s8b").write_bytes(
        b"made up: half a file of a lost task"
    )
    result = sorted(read_tokens(spark, tmp_path).collect(), key=lambda row: row.start)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert [row.doc_id for row in result] == [0, *[1] * 91, None]
    assert sorted(row.ids for row in result) == sorted(
        reference_token_ids(tokenizer, t) for _, t in rows
    )
    assert [row.start for row in result[1:]] == [
        row.start + len(row.ids) for row in result[:-1]
    ]
    with pytest.raises(FileExistsError):
        write_tokens(docs, tmp_path, vocabulary)
