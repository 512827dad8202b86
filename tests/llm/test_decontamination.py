"""Tests for detecting benchmark contamination in documents. All items here are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seatcast.llm import decontamination, jobs
from seatcast.llm.decontamination import (
    HammingIndex,
    LeakSearchConfig,
    SimHasher,
    drop_contaminated,
    find_leaks,
)
from seatcast.llm.text import Words
from tests.llm.support import replace_words, generate_text, words

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def collect_leaks(spark, docs, items, config=LeakSearchConfig()):
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    return {
        row.doc_id: dict(row.leaks) for row in find_leaks(docs, items, config).collect()
    }


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(1 << 64, size=300, dtype=np.uint64)
    flip_masks = np.packbits(rng.random((3000, 64)) < (radius + 0.5) / 64).view(
        np.uint64
    )
    queries = np.tile(fingerprints, 10) ^ flip_masks
    actual = {
        pair
        for batch in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


def test_prefix_sum_fingerprints_match_reference_simhash():
    tokens = Words.of(pa.array([generate_text(30_000, 0).encode()]))
    starts = np.array([0, 7, 29_000])
    for start, fingerprint in zip(
        starts, SimHasher(tokens).fingerprints(starts, starts + 40)
    ):
        bits = np.unpackbits(tokens.hashes[start : start + 40].view("u1")).reshape(
            40, 64
        )
        weighted_sums = tokens.lengths[start : start + 40] @ (2.0 * bits - 1)
        assert fingerprint == np.packbits(weighted_sums > 0).view("u8")[0]


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_bytes=20_000)]
)
def test_detects_items_of_any_length_at_any_offset(spark, search):
    items = [
        (length, generate_text(length, ("item", length)))
        for length in [*range(5, 70), 30_000]
    ]
    docs = [
        (
            100 * length + offset,
            f"{generate_text(offset, length)} {text} {generate_text(offset % 3, offset)}",
        )
        for length, text in items
        for offset in range(9)
    ]
    assert collect_leaks(spark, docs, items, search) == {
        n: {n // 100: 1.0} for n, _ in docs
    }


def test_detects_near_duplicates_without_false_positives(spark):
    item_words = words(60, "item")
    texts = {
        1: f"{generate_text(80_000, 1)} {' '.join(item_words)}",
        2: ",\n".join(item_words).upper(),
        3: " ".join([*item_words[:52], "changed", *item_words[53:]]),
        4: " ".join([*item_words[:5], "added", *item_words[5:]]),
        5: " ".join(reversed(item_words)),
        6: f"{' '.join(item_words[:30])} {generate_text(200, 2)} {' '.join(item_words[30:])}",
        7: generate_text(500, 3),
    }
    leaks = collect_leaks(spark, texts.items(), [(0, " ".join(item_words))])
    assert [n for n in texts if leaks[n]] == [1, 2, 3, 4]
    weights = [sum(map(len, item_words[i : i + 5])) for i in range(56)]
    assert leaks[3][0] == pytest.approx(1 - sum(weights[48:53]) / sum(weights))


def test_detects_short_items_and_items_without_spaces(spark):
    items = [
        "Who wrote the atlas?",
        "quizzaciously",
        "这道虚构的题目问的是哪一条河流最长",
    ]
    docs = [
        (n, f"{generate_text(40, n)} 前文{item}后文 {generate_text(9, -n)}")
        for n, item in enumerate(items)
    ]
    docs.append((9, "Who wrote the song? 哪一条河流最长"))
    expected = {n: {n: 1.0} for n in range(3)} | {9: {}}
    assert collect_leaks(spark, docs, list(enumerate(items))) == expected


def test_edited_copies_match_brute_force_weighted_shingle_containment(spark):
    def get_shingles(text: str) -> set[tuple]:
        return set(zip(*(text.split()[n:] for n in range(5))))

    def total_weight(shingles: set[tuple]) -> int:
        return sum(len("".join(shingle)) for shingle in shingles)

    items = {
        n: f"{generate_text(20 + n % 60, n)} {'long' * 9} {generate_text(9, -n)}"
        for n in range(1, 301)
    }
    docs = {
        n: f"{generate_text(n % 7, 0)} {replace_words(text, 1 + n % 3, n)} end"
        for n, text in items.items()
    }
    item_shingles = {n: get_shingles(text) for n, text in items.items()}
    containment = {
        n: total_weight(shingles & get_shingles(docs[n])) / total_weight(shingles)
        for n, shingles in item_shingles.items()
    }
    expected = {
        (n, n, round(score, 9)) for n, score in containment.items() if score >= 0.8
    }
    leaks = collect_leaks(spark, docs.items(), items.items())
    actual = {
        (n, item_id, round(score, 9))
        for n in docs
        for item_id, score in leaks[n].items()
    }
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 100


def test_detects_long_item_from_any_contiguous_span_above_threshold(spark):
    item_words = words(60_000, "item")
    docs = [
        (start, " ".join(item_words[start : start + 13_000]))
        for start in (8_000, 38_000)
    ]
    docs.append((0, " ".join(item_words[:11_000])))
    leaks = collect_leaks(
        spark, docs, [(0, " ".join(item_words))], LeakSearchConfig(threshold=0.2)
    )
    expected_scores = {0: pytest.approx(13 / 60, abs=0.01)}
    assert leaks == {8_000: expected_scores, 38_000: expected_scores, 0: {}}


def test_detects_items_across_batch_boundaries_in_long_document(spark):
    batch_size = decontamination._WORD_BATCH_SIZE
    filler = words(3 * batch_size, "filler")
    items = [(n, generate_text(n, ("item", n))) for n in (30, 4500)]
    docs = [
        (10**6 * n + offset, " ".join([*filler[:offset], text, *filler[offset:]]))
        for n, text in items
        for offset in (batch_size - 20, batch_size - 1, batch_size, 2 * batch_size - 1)
    ]
    assert collect_leaks(spark, docs, items) == {n: {n // 10**6: 1.0} for n, _ in docs}


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    item = generate_text(20, "item")
    items = [(1, item), (1, item), (2, item), (3, None), (4, ""), (5, "?!")]
    rows = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "no word?!")]
    docs_df = spark.createDataFrame(
        [(*r, "x", 0) for r in rows], f"{DOCS}, digest string, leaks int"
    )
    items = spark.createDataFrame(items, ITEMS)
    result_df = find_leaks(docs_df, items).select(
        "doc_id", "digest", "contaminated", "leaks.item_id"
    )
    expected = [
        (n, "x", text == item, (1, 2) if text == item else ()) for n, text in rows
    ]
    assert Counter((*row[:3], tuple(row[3])) for row in result_df.collect()) == Counter(
        expected
    )
    assert sorted(drop_contaminated(docs_df, items).collect()) == [
        (*r, "x", 0) for r in rows[3:]
    ]


def test_empty_tables(spark):
    assert collect_leaks(spark, [], [(1, generate_text(20, 1))]) == {}
    assert collect_leaks(spark, [(1, generate_text(20, 1))], []) == {1: {}}
    assert collect_leaks(spark, [(1, None)], [(1, None)]) == {1: {}}


def test_job_matches_substring_search(spark, model_dir):
    def load_normalized_texts(table_name):
        rows = jobs.table(spark, model_dir, table_name).collect()
        return {
            row[0]: " ".join(["", *re.findall(r"\w+", row.text.lower()), ""])
            for row in rows
        }

    items = load_normalized_texts("benchmark")
    expected = {
        n: [i for i in items if items[i] in text]
        for n, text in load_normalized_texts("documents").items()
    }
    actual = jobs.find_benchmark_leaks(spark, model_dir).collect()
    assert any(expected.values())
    assert {row.doc_id: row["items"] for row in actual} == expected
