"""Character normalization, word hashing and shingling for batches of UTF-8 texts."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatcast.llm.arrays import (
    get_binary_buffers,
    iter_weighted_slices,
    expand_counts,
    counts_to_offsets,
    hash_spans,
)

# Texts are processed in chunks of about this size so that the arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 16
SPACE = ord(" ")
_WHITESPACE_RE = re.compile(rb"\s")
# Code point ranges of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer,
# kana, and three ranges of CJK ideographs.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x0F00),
        (0x1000, 0x10A0),
        (0x1780, 0x1800),
        (0x3040, 0x3100),
        (0x3400, 0xA000),
        (0xF900, 0xFB00),
        (0x20000, 0x323B0),
    ]
)


def is_visible(character: str) -> bool:
    """Return whether the character is not whitespace."""
    return not character.isspace()


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def is_alphanumeric(character: str) -> bool:
    """Return whether the character is a Unicode letter, combining mark or number."""
    return unicodedata.category(character)[0] in "LMN"


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a binary column, each holding about ``CHUNK_BYTES`` or one longer text."""
    return iter_weighted_slices(pc.binary_length(texts).to_numpy() + 2, CHUNK_BYTES)


def iter_split_texts(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Split long texts at whitespace and yield chunks of (fragments, source text indices)."""
    data, offsets = get_binary_buffers(texts)
    split_points = []
    for text_idx in np.flatnonzero(np.diff(offsets) > CHUNK_BYTES):
        pos, end = offsets[text_idx : text_idx + 2].tolist()
        while match := _WHITESPACE_RE.search(data, pos + CHUNK_BYTES, end):
            split_points.append(pos := match.start())
    insert_idx = np.searchsorted(offsets, split_points)
    source_idx = np.insert(np.arange(len(texts)), insert_idx, insert_idx - 1)
    buffers = [
        None,
        pa.py_buffer(np.insert(offsets, insert_idx, split_points)),
        pa.py_buffer(data),
    ]
    fragments = pa.Array.from_buffers(pa.large_binary(), len(source_idx), buffers)
    return (
        (fragments[chunk], source_idx[chunk]) for chunk in iter_text_chunks(fragments)
    )


def normalize_code_points(
    texts: pa.Array, keep: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of all texts and the offset of each text.

    Each text is padded with a space on both sides. Characters rejected by ``keep`` are replaced
    with spaces.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    lookup = np.zeros(codes.max(initial=0) + 1, np.uint32)
    lookup[codes] = 1
    for code in np.flatnonzero(lookup).tolist():
        lookup[code] = ord(chr(code).lower()[0]) if keep(chr(code)) else SPACE
    return lookup[codes], counts_to_offsets([len(text) for text in padded])


@dataclass(frozen=True)
class Words:
    """Flat word arrays for a batch; text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        keep: Callable[[str], bool] = is_visible,
        split_unspaced: bool = False,
    ) -> "Words":
        """Split a non-empty batch of texts into runs of characters that pass ``keep``.

        Case is ignored. With ``split_unspaced``, each character of a script written without spaces
        is treated as a separate word.
        """
        parts, counts = [], np.zeros(len(texts), np.int64)
        for fragments, text_idx in iter_split_texts(texts):
            codes, offsets = normalize_code_points(fragments, keep)
            boundaries = np.flatnonzero(np.diff(codes != SPACE)) + 1
            if split_unspaced and codes.max() >= _UNSPACED_SCRIPT_RANGES[0]:
                is_unspaced = (
                    _UNSPACED_SCRIPT_RANGES.searchsorted(codes, "right") % 2 == 1
                )
                in_word = codes != SPACE
                split_points = (
                    np.flatnonzero(
                        (is_unspaced[1:] | is_unspaced[:-1])
                        & in_word[1:]
                        & in_word[:-1]
                    )
                    + 1
                )
                boundaries = np.sort(
                    np.concatenate([boundaries, split_points, split_points])
                )
            begin, end = boundaries[::2], boundaries[1::2]
            np.add.at(counts, text_idx, np.diff(np.searchsorted(begin, offsets)))
            parts.append((hash_spans(codes, begin, end), end - begin))
        return cls(*map(np.concatenate, zip(*parts)), counts_to_offsets(counts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle of ``size`` consecutive words.

        A text with fewer words, or none, produces a single shingle.
        """
        text_idx, shingle_idx = expand_counts(np.maximum(self.counts - size + 1, 1))
        begin = self.offsets[text_idx] + shingle_idx
        end = np.minimum(begin + size, self.offsets[text_idx + 1])
        return text_idx, hash_spans(self.hashes, begin, end)
