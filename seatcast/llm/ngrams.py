"""Hashed character n-gram features for the text classifiers."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatcast.llm.arrays import count_distinct_batches
from seatcast.llm.text import (
    SPACE,
    normalize_code_points,
    is_alphanumeric,
    iter_text_chunks,
    iter_split_texts,
)

# A prime near the 32-bit golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_COUNTERS_PER_TASK = 1 << 24
_OUTPUT_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the character n-grams of lowercased text into ``2 ** bits`` features.

    Each run of characters rejected by ``keep`` collapses to one space, and each text is padded with
    a space at both ends.
    """

    sizes: Sequence[int]
    bits: int
    keep: Callable[[str], bool] = is_alphanumeric

    @property
    def features(self) -> int:
        """The number of possible features."""
        return 1 << self.bits

    def _keys(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield batches of n-gram keys: text index in the high bits, feature in the low bits."""
        text_ids = np.arange(
            len(texts), dtype=np.min_scalar_type(len(texts) << self.bits)
        )
        codes = np.zeros(0, np.uint32)
        prefixes = text_ids[:0]
        max_size = max(self.sizes)
        for segments, text_idx in iter_split_texts(texts):
            # Carry over the end of the previous chunk to capture n-grams that span the boundary.
            (new_codes, offsets), overlap = normalize_code_points(
                segments, self.keep
            ), min(len(codes), max_size)
            codes = np.r_[codes[-max_size:], new_codes]
            prefixes = np.r_[
                prefixes[-max_size:],
                np.repeat(text_ids[text_idx] << self.bits, np.diff(offsets)),
            ]
            mask = np.r_[True, (codes[:-1] != SPACE) | (prefixes[:-1] != prefixes[1:])]
            mask |= codes != SPACE
            codes, prefixes = codes[mask], prefixes[mask]
            yield self._hashed(codes, prefixes, overlap)

    def _hashed(
        self, codes: np.ndarray, prefixes: np.ndarray, overlap: int
    ) -> np.ndarray:
        """Return the keys of n-grams within one text that end after the first ``overlap`` codes."""
        keys = []
        hashes = np.zeros(len(codes) + 1, np.uint32)
        for size in range(1, max(self.sizes) + 1):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + codes[size - 1 :]
            ) * _HASH_MULTIPLIER
            if size in self.sizes:
                start_prefixes = prefixes[: len(hashes)]
                is_valid = start_prefixes == prefixes[size - 1 :]
                is_valid[: max(overlap - size + 1, 0)] = False
                keys.append((start_prefixes | hashes >> (32 - self.bits))[is_valid])
        return np.concatenate(keys)

    def _parts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> self.bits).astype(np.intp), (keys & (self.features - 1)).astype(
            np.intp
        )

    def occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return batches of ``(text index, feature)`` arrays, with one entry per n-gram."""
        return map(self._parts, self._keys(texts))

    def counted(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse counts as ``(text index, feature, count)`` arrays, sorted by text index."""
        keys, counts = count_distinct_batches(self._keys(texts))
        return *self._parts(keys), counts

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(text index, feature)`` arrays for the distinct features of each text."""
        return self.counted(texts)[:2]

    def tallies(self, df: DataFrame, once_per_text: bool = False) -> DataFrame:
        """Return partial counts ``(label, feature, count)`` from binary ``text`` and int ``label``.

        Counts are pre-aggregated per task, so the downstream shuffle scales with the number of
        tasks rather than the amount of text.
        """

        def extract_features(
            texts: pa.Array,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            if once_per_text:
                return (self.present(texts[chunk]) for chunk in iter_text_chunks(texts))
            return self.occurrences(texts)

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = {}
            for batch in batches:
                labels = batch["label"].to_numpy()
                for label in np.unique(labels).tolist():
                    if label not in counts:
                        if len(counts) * self.features >= _COUNTERS_PER_TASK:
                            yield from _flush_counts(counts)
                        counts[label] = np.zeros(self.features, np.int64)
                    for _, feature in extract_features(
                        batch["text"].filter(labels == label)
                    ):
                        np.add.at(counts[label], feature, 1)
            yield from _flush_counts(counts)

        schema = "label long, feature long, count long"
        return df.select("label", "text").mapInArrow(count_features, schema)


def _flush_counts(counts_by_label: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while counts_by_label:
        label, counts = counts_by_label.popitem()
        features = np.flatnonzero(counts)
        columns = {
            "label": np.full(len(features), label),
            "feature": features,
            "count": counts[features],
        }
        yield from pa.table(columns).to_batches(_OUTPUT_BATCH_SIZE)
