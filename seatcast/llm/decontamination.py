"""Detect benchmark contamination with sliding-window SimHash and weighted shingle verification.

Benchmark items are bucketed by length. For each bucket, a window of about that many words slides
over every document with a stride of an eighth of its size, and every item window of that size is
indexed. A copied item therefore always contains a document window that equals an indexed one.

The 64-bit fingerprints are split into four blocks. Two fingerprints that differ in at most
``radius`` bits differ in at most ``radius // 4`` bits in some block, so looking up each block among
the indexed blocks and their bit-flip variants finds every match (multi-index hashing; Norouzi,
Punjani and Fleet, 2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.arrays import (
    iter_weighted_slices,
    distinct,
    expand_counts,
    counts_to_offsets,
    mix_hash64,
    hash_spans,
)
from seatcast.llm.frames import (
    left_join_null_safe,
    digest,
    with_running_total,
    stage,
    utf8_bytes,
)
from seatcast.llm.text import Words, is_alphanumeric, iter_text_chunks
from seatcast.runtime import create_small_df, union_by_name

_FINGERPRINT_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
# Fingerprinting caps both the word weight (its length) and the window size so that the sums over a
# window fit in 16 bits. Neither cap applies to verification.
_MAX_WORD_WEIGHT = 16
_MAX_WINDOW_WORDS = 4000
_WORD_BATCH_SIZE = 1 << 15
_CANDIDATE_BATCH_SIZE = 1 << 20
_MATCHES_SCHEMA = "digest binary, item long, similarity double"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and memory limits for benchmark leak detection.

    A word's weight is its length, and a shingle's weight is the sum of its word weights. An item's
    *similarity* to a document span is the weighted fraction of its distinct shingles found in that
    span. An item shorter than a shingle is treated as a single shingle; raise ``least_item_words``
    if a benchmark has bare answers such as "yes". The benchmark is searched ``block_bytes`` of text
    at a time, which bounds per-task memory.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    block_bytes: int = 1 << 19
    least_item_words: int = 1


def _compute_word_weights(words: Words) -> np.ndarray:
    return np.minimum(words.lengths, _MAX_WORD_WEIGHT).astype(np.uint16)


class SimHasher:
    """Compute weighted SimHash fingerprints for arbitrary word spans using prefix sums."""

    def __init__(self, words: Words):
        weights = _compute_word_weights(words)
        votes = (
            np.unpackbits(words.hashes.view(np.uint8)).reshape(-1, 64)
            * weights[:, None]
        )
        # Pack four 16-bit counters per uint64; carries cancel out when prefix sums are subtracted.
        self.votes = np.zeros((len(weights) + 1, 16), np.uint64)
        np.cumsum(votes.view(np.uint64), axis=0, out=self.votes[1:])
        self.totals = counts_to_offsets(weights)

    def fingerprints(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return each span's fingerprint, setting each bit by strict weighted majority vote."""
        votes = (self.votes.take(end, axis=0) - self.votes.take(begin, axis=0)).view(
            np.uint16
        )
        half_weight = ((self.totals[end] - self.totals[begin]) // 2).astype(np.uint16)
        return np.packbits(votes > half_weight[:, None]).view(np.uint64)


class HammingIndex:
    """Index of 64-bit fingerprints that finds all entries within a Hamming radius of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _FINGERPRINT_BLOCKS
        )
        slots = (
            self._slots(fingerprints)[:, None] ^ flip_masks.astype(np.int32)
        ).ravel()
        self.entries = (
            slots.argsort() // (_FINGERPRINT_BLOCKS * len(flip_masks))
        ).astype(np.int32)
        self.sizes = np.bincount(
            slots, minlength=_FINGERPRINT_BLOCKS * _BLOCK_VALUES
        ).astype(np.int32)
        self.starts = counts_to_offsets(self.sizes).astype(np.int32)

    @staticmethod
    def _slots(fingerprints: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(np.uint16).reshape(-1, _FINGERPRINT_BLOCKS)
        return (
            blocks + np.arange(_FINGERPRINT_BLOCKS, dtype=np.int32) * _BLOCK_VALUES
        ).ravel()

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, stored) index pairs within the radius. Pairs may repeat."""
        slots = self._slots(queries)
        sizes = self.sizes.take(slots)
        probes = np.flatnonzero(sizes > 0)
        starts = self.starts.take(slots[probes])
        sizes = sizes[probes]
        for chunk in iter_weighted_slices(sizes, _CANDIDATE_BATCH_SIZE):
            probe_idx, offset = expand_counts(sizes[chunk])
            query_idx = (probes[chunk] // _FINGERPRINT_BLOCKS)[probe_idx]
            stored_idx = self.entries[starts[chunk][probe_idx] + offset]
            in_radius = (
                np.bitwise_count(
                    queries[query_idx] ^ self.fingerprints.take(stored_idx)
                )
                <= self.radius
            )
            yield query_idx[in_radius], stored_idx[in_radius]


def _get_length_bucket(words: int) -> int:
    """Return the largest bucket length up to ``words``; buckets grow by about 25% per step."""
    length = 1
    while (next_length := max(length + 1, length * 5 // 4)) <= min(
        words, _MAX_WINDOW_WORDS
    ):
        length = next_length
    return length


def _deduplicate_rows(*columns: np.ndarray) -> list[np.ndarray]:
    """Deduplicate equal-length columns, keeping one row per distinct combination of values."""
    order = np.lexsort(columns)
    is_new_row = np.any([np.diff(column[order]) != 0 for column in columns], axis=0)
    return [column[order[np.r_[True, is_new_row]]] for column in columns]


def _iter_word_chunks(words: Words) -> Iterator[tuple[int, Words]]:
    """Yield (start offset, chunk of words), splitting long texts into overlapping chunks.

    Split points are relative to each text's start, so its windows do not depend on adjacent texts.
    """
    text_idx, split_idx = expand_counts(
        np.maximum(words.counts - 1, 0) // _WORD_BATCH_SIZE
    )
    split_points = words.offsets[text_idx] + (split_idx + 1) * _WORD_BATCH_SIZE
    for start, end in pairwise([0, *split_points.tolist(), len(words.hashes)]):
        chunk = slice(start, end + _MAX_WINDOW_WORDS)
        offsets = np.clip(words.offsets, chunk.start, chunk.stop) - start
        yield start, Words(words.hashes[chunk], words.lengths[chunk], offsets)


class _WindowIndex:
    """Fingerprint index over every window of the items in one length bucket."""

    def __init__(
        self,
        items: Words,
        hasher: SimHasher,
        bucket_items: np.ndarray,
        length: int,
        radius: int,
    ):
        self.step = math.ceil(length / 8)
        self.size = length - self.step + 1
        member_idx, offset = expand_counts(items.counts[bucket_items] - self.size + 1)
        begin = items.offsets[bucket_items[member_idx]] + offset
        # Offsets only need one-stride precision, so adjacent equal fingerprints share an entry.
        fingerprints, self.item, self.place = _deduplicate_rows(
            hasher.fingerprints(begin, begin + self.size),
            bucket_items[member_idx],
            offset + -offset % self.step,
        )
        self.index = HammingIndex(fingerprints, radius)

    def candidates(self, words: Words, hasher: SimHasher) -> Iterator[list[np.ndarray]]:
        """Yield batches of (text index, item index, item's start word to within one stride)."""
        last_start = np.maximum(words.counts - self.size, 0)
        text_idx, step_idx = expand_counts(
            np.where(words.counts > 0, -(-last_start // self.step) + 1, 0)
        )
        begin = words.offsets[text_idx] + np.minimum(
            step_idx * self.step, last_start[text_idx]
        )
        end = np.minimum(begin + self.size, words.offsets[text_idx + 1])
        for window_idx, stored_idx in self.index.search(
            hasher.fingerprints(begin, end)
        ):
            if len(window_idx):
                start = begin[window_idx] - self.place[stored_idx]
                yield _deduplicate_rows(
                    text_idx[window_idx], self.item[stored_idx], start
                )


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, texts: pa.Array, search: LeakSearchConfig):
        items = Words.of(texts, is_alphanumeric, split_unspaced=True)
        self.search, self.lengths = search, items.counts
        eligible_items = np.flatnonzero(items.counts >= max(search.least_item_words, 1))
        buckets = np.array(
            [
                _get_length_bucket(word_count)
                for word_count in items.counts[eligible_items]
            ],
            int,
        )
        hasher = SimHasher(items)
        self.windows = [
            _WindowIndex(
                items, hasher, eligible_items[buckets == length], length, search.radius
            )
            for length in np.unique(buckets).tolist()
        ]

        self.spans = items.counts.clip(1, search.shingle_words)
        item_idx, offset = expand_counts(items.counts - self.spans + 1)
        begin = items.offsets[item_idx] + offset
        self.shingles, first_idx = np.unique(
            self._keys(items, begin, item_idx), return_index=True
        )
        prefix_sums = counts_to_offsets(items.lengths)
        self.weights = (prefix_sums[begin + self.spans[item_idx]] - prefix_sums[begin])[
            first_idx
        ]
        self.item_weights = np.bincount(item_idx[first_idx], self.weights, len(texts))

    def _keys(
        self, words: Words, begin: np.ndarray, item_idx: np.ndarray
    ) -> np.ndarray:
        """Hash each shingle together with the index of the item it is compared against."""
        shingles = hash_spans(words.hashes, begin, begin + self.spans[item_idx])
        return shingles ^ mix_hash64(item_idx.astype(np.uint64))

    def _candidates(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text index, item index, start) in batches small enough to verify at once."""
        for chunk_start, word_chunk in _iter_word_chunks(words):
            hasher = SimHasher(word_chunk)
            for window_index in self.windows:
                for text_idx, item_idx, start in window_index.candidates(
                    word_chunk, hasher
                ):
                    for batch in iter_weighted_slices(
                        self.lengths[item_idx], _CANDIDATE_BATCH_SIZE
                    ):
                        yield text_idx[batch], item_idx[batch], chunk_start + start[
                            batch
                        ]

    def _similarities(
        self,
        words: Words,
        text_idx: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        """Compute exact similarities, padding both sides to allow for inserted and deleted words."""
        margin = self.lengths[item_idx] // 8 + 1
        begin = np.maximum(start - margin, words.offsets[text_idx])
        end = np.minimum(
            start + self.lengths[item_idx] + 2 * margin, words.offsets[text_idx + 1]
        )
        candidate_idx, offset = expand_counts(
            np.maximum(end - begin - self.spans[item_idx] + 1, 0)
        )
        keys = self._keys(words, begin[candidate_idx] + offset, item_idx[candidate_idx])
        shingle_idx = np.searchsorted(self.shingles, keys) % len(self.shingles)
        hits, _ = distinct(
            (candidate_idx * len(self.shingles) + shingle_idx)[
                self.shingles[shingle_idx] == keys
            ]
        )
        candidate_idx, shingle_idx = np.divmod(hits, len(self.shingles))
        return (
            np.bincount(candidate_idx, self.weights[shingle_idx], len(item_idx))
            / self.item_weights[item_idx]
        )

    def matches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (text index, item index, similarity) that meet the threshold."""
        words = Words.of(texts, is_alphanumeric, split_unspaced=True)
        for text_idx, item_idx, start in self._candidates(words):
            similarity = self._similarities(words, text_idx, item_idx, start)
            if (is_match := similarity >= self.search.threshold).any():
                yield text_idx[is_match], item_idx[is_match], similarity[is_match]


def _match_item_block(
    texts: DataFrame, block: pa.Table, search: LeakSearchConfig
) -> DataFrame:
    """Return the maximum similarity of each matching (text, item) pair for one block of items."""
    index = _BenchmarkIndex(block["text"].combine_chunks(), search)
    item_keys = block["item"].to_numpy()

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                for text_idx, item_idx, similarity in index.matches(
                    batch["text"][chunk]
                ):
                    columns = (
                        batch["digest"][chunk].take(text_idx),
                        item_keys[item_idx],
                        similarity,
                    )
                    yield pa.record_batch(
                        list(columns), ["digest", "item", "similarity"]
                    )

    matches = texts.mapInArrow(match_batches, _MATCHES_SCHEMA)
    return stage(
        matches.groupBy("digest", "item").agg(F.max("similarity").alias("similarity"))
    )


def _find_leak_matches(
    docs: DataFrame,
    items: DataFrame,
    search: LeakSearchConfig,
    text_col: str,
    item_id_col: str,
) -> DataFrame:
    """Return the text ``digest``, ``item_id`` and ``similarity`` of every match."""
    items = items.select(
        F.col(item_id_col).alias("item_id"), utf8_bytes("text").alias("text")
    ).distinct()
    items = stage(
        items.withColumns({"item": F.monotonically_increasing_id(), "all": F.lit(0)})
    )
    items_with_totals = with_running_total(items, "all", ["item"], F.length("text") + 1)
    items = stage(
        items_with_totals.withColumn(
            "block", F.floor(F.col("through") / search.block_bytes)
        )
    )
    texts = docs.select(
        digest(utf8_bytes(text_col)).alias("digest"), utf8_bytes(text_col).alias("text")
    )
    match_dfs = [create_small_df(docs.sparkSession, [], _MATCHES_SCHEMA)]
    for (block,) in items.select("block").distinct().collect():
        block_items = items.where(F.col("block") == block).select("item", "text")
        match_dfs.append(_match_item_block(texts, block_items.toArrow(), search))
    return (
        union_by_name(match_dfs)
        .join(items.select("item", "item_id"), "item")
        .drop("item")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
    item_id_col: str = "item_id",
) -> DataFrame:
    """Flag documents that contain any of the benchmark ``items``, which need a ``text`` column.

    Adds ``leaks``, an array of ``(item_id, similarity)`` sorted by id, and ``contaminated``.

    Words are runs of letters and digits, and matching ignores case, punctuation and spacing.
    In scripts without spaces, each character is a word. Null and empty documents are never flagged,
    and items with no words match nothing. Duplicate item rows count once, and different items with
    the same text are all listed.
    """
    leaks_agg = F.sort_array(F.collect_list(F.struct("item_id", "similarity"))).alias(
        "leaks"
    )
    leaks = (
        _find_leak_matches(docs, items, search, text_col, item_id_col)
        .groupBy("digest")
        .agg(leaks_agg)
    )
    return left_join_null_safe(
        docs, stage(leaks), digest=digest(utf8_bytes(text_col))
    ).withColumns(
        {
            "leaks": F.coalesce("leaks", F.array()),
            "contaminated": F.col("leaks").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
    item_id_col: str = "item_id",
) -> DataFrame:
    """Drop the documents that ``find_leaks`` would flag, leaving the columns unchanged."""
    leaked_digests = stage(
        _find_leak_matches(docs, items, search, text_col, item_id_col)
        .select("digest")
        .distinct()
    )
    keyed_docs = docs.select(
        digest(utf8_bytes(text_col)).alias("digest"), F.struct("*").alias("row")
    )
    return keyed_docs.join(leaked_digests, "digest", "left_anti").select("row.*")
