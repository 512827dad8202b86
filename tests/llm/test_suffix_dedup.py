"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatcast.llm import jobs, suffix_dedup
from seatcast.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import replace_words, generate_text

DOCS_SCHEMA = "doc_id long, text string"


def brute_force_dedup(texts, length, keep_first):
    """Yield the removed spans and remaining bytes of each text, in input order."""
    contents = [(text or "").encode() for text in texts]
    windows = [
        [c[i : i + length] for i in range(len(c) - length + 1)] for c in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for content, doc_windows in zip(contents, windows):
        removed = np.zeros(len(content), bool)
        for start, window in enumerate(doc_windows):
            if window in seen if keep_first else counts[window] > 1:
                removed[start : start + length] = True
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(content)), removed.__getitem__)
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], np.frombuffer(content, "u1")[
            ~removed
        ].tobytes()


def assert_matches_brute_force(spark, texts, length, keep_first, **options):
    docs = spark.createDataFrame(list(enumerate(texts))[::-1], DOCS_SCHEMA)
    result = (
        remove_duplicate_substrings(docs, length, keep_first, **options)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        ([tuple(span) for span in row.removed_spans], row.kept_bytes) for row in result
    ]
    assert actual == list(brute_force_dedup(texts, length, keep_first))


@given(st.text("ab", min_size=8, max_size=80), st.integers(1, 8))
def test_longest_previous_factors_match_brute_force(text, depth):
    starts = np.arange(len(text) - depth + 1)
    suffix_array, lcp = suffix_dedup.build_suffix_array(
        np.frombuffer(text.encode(), "u1"), starts, depth
    )
    prefixes = [text[start : start + depth] for start in starts]
    expected = [
        max(
            (len(commonprefix([prefixes[i], other])) for other in prefixes[:i]),
            default=0,
        )
        for i in suffix_array
    ]
    assert [prefixes[i] for i in suffix_array] == sorted(prefixes)
    assert suffix_dedup.longest_previous_factors(suffix_array, lcp).tolist() == expected


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_shared_passages_duplicates_and_edge_cases(spark, keep_first):
    passage = generate_text(70, "passage")
    story = generate_text(400, "story")
    at_threshold = generate_text(60, "exact")[:200]
    below_threshold = generate_text(60, "short")[:199]
    split_text = generate_text(60, "halves")[:300]
    texts = [
        *(
            f"{generate_text(n, n)} {passage} {generate_text(50 - n, -n)}"
            for n in range(0, 50, 7)
        ),
        *(replace_words(story, n, n) for n in (0, 0, 1, 3, 9)),
        *(
            f"<{at_threshold}>",
            f"[{at_threshold}]",
            f"<{below_threshold}>",
            f"[{below_threshold}]",
        ),
        *(split_text[:150], split_text[150:], split_text),
        *(
            "a" * 200,
            "b" * 201,
            "c" * 5000,
            "xyz" * 68,
            "é語" * 300,
            generate_text(25, "twice") * 3,
        ),
        *(None, "", " ", generate_text(60_000, "long") + passage),
    ]
    assert_matches_brute_force(spark, texts, 200, keep_first)


@pytest.mark.parametrize(("length", "keep_first"), [(12, True), (20, False), (1, True)])
def test_skewed_buckets_are_split_without_losing_matches(spark, length, keep_first):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aaab", k=rng.randrange(200))) for _ in range(80)]
    assert_matches_brute_force(spark, texts, length, keep_first, bucket_suffixes=6)


def test_handles_duplicate_rows_null_ids_and_column_conflicts(spark):
    first_text = generate_text(50, 1)
    second_text = generate_text(50, 2)
    rows = [(1, first_text), (1, first_text), (None, second_text), (9, second_text)]
    docs = spark.createDataFrame(
        [(*row, "x", "y") for row in rows],
        f"{DOCS_SCHEMA}, fingerprint string, kept_text string",
    )
    result = (
        remove_duplicate_substrings(docs)
        .select("doc_id", "fingerprint", "kept_text")
        .collect()
    )
    assert Counter(result) == {
        (1, "x", first_text): 2,
        (9, "x", second_text): 1,
        (None, "x", ""): 1,
    }
    assert [
        row.kept_text
        for row in remove_duplicate_substrings(docs, keep_first=False).collect()
    ] == [""] * 4


def test_handles_empty_input(spark):
    assert (
        remove_duplicate_substrings(spark.createDataFrame([], DOCS_SCHEMA))
        .select("kept_text")
        .collect()
        == []
    )


def test_job_matches_brute_force(spark, sample_dir):
    docs = jobs.table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    expected = []
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force_dedup([doc.text for doc in docs], 200, False)
    ):
        size = len(doc.text.encode())
        expected.append(
            (
                doc.doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        sorted(jobs.remove_repeated_passages(spark, sample_dir).collect()) == expected
    )
