"""Simple-8b word-aligned encoding of unsigned 64-bit integers (Anh and Moffat, 2010).

The top four bits of a word select how the other 60 are divided into equal-width fields, which are
filled from the least significant bits up. Each word packs as many values as fit and is always full.
Values wider than 60 bits are escaped: an escape word, which decodes to no values, stores the top
four bits, and the next word stores the rest.

Values are encoded in word-aligned blocks, and the block offsets are recorded. Any contiguous range
of blocks can therefore be decoded independently. All words with the same selector are unpacked in
one vectorized step.
"""

import numpy as np

from seatcast.llm.arrays import counts_to_offsets

BLOCK_VALUES = 1024
PAYLOAD_BITS = 60
ESCAPE_SELECTOR = 0
# Values per word and bits per value for each selector. Selector 0 is the escape, and selector 1
# encodes a run of zeros.
SELECTOR_COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64
)

_PAYLOAD_MASK = np.uint64((1 << PAYLOAD_BITS) - 1)
_SINGLE_VALUE_SELECTOR = len(SELECTOR_COUNTS) - 1
_OVERFLOW_WIDTH = 255


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    for shift in (1, 2, 4, 8, 16, 32):
        values |= values >> shift
    return np.bitwise_count(values)


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest selector for a word starting at each value and staying within its block."""
    max_widths = np.pad(
        _bit_lengths(values),
        (0, -len(values) % BLOCK_VALUES),
        constant_values=_OVERFLOW_WIDTH,
    ).reshape(-1, BLOCK_VALUES)
    selectors = np.full(max_widths.shape, _SINGLE_VALUE_SELECTOR, np.uint8)
    for selector in range(_SINGLE_VALUE_SELECTOR - 1, ESCAPE_SELECTOR, -1):
        # Each count is at most twice the previous one, so two shorter windows cover the longer one.
        count_delta = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_widths[:, :-count_delta] = np.maximum(
            max_widths[:, :-count_delta], max_widths[:, count_delta:]
        )
        max_widths[:, -count_delta:] = _OVERFLOW_WIDTH
        selectors -= max_widths <= int(SELECTOR_WIDTHS[selector])
    return selectors.ravel()[: len(values)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of the first value in each word, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _get_field_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and bit offset of each field within a word, as column vectors."""
    field_idx = np.arange(SELECTOR_COUNTS[selector])[:, None]
    return field_idx, field_idx.astype(np.uint64) * SELECTOR_WIDTHS[selector]


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded words and each block's word offset, ending with the total word count."""
    values = values.astype(np.uint64)
    selectors = _choose_selectors(values)
    starts = _find_word_starts(selectors)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx, (field_idx, shifts) = np.flatnonzero(
            selectors == selector
        ), _get_field_layout(selector)
        words[word_idx] |= (
            np.bitwise_or.reduce(values[starts[word_idx] + field_idx] << shifts)
            & _PAYLOAD_MASK
        )

    escape_idx = np.flatnonzero(values[starts] > _PAYLOAD_MASK)
    words = np.insert(words, escape_idx, values[starts[escape_idx]] >> PAYLOAD_BITS)
    starts = np.insert(starts, escape_idx, starts[escape_idx])
    return words, starts.searchsorted(
        np.arange(0, len(values) + BLOCK_VALUES, BLOCK_VALUES)
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the words of any contiguous range of complete blocks."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = counts_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx, (field_idx, shifts) = np.flatnonzero(
            selectors == selector
        ), _get_field_layout(selector)
        values[starts[word_idx] + field_idx] = (words[word_idx] >> shifts) & (
            (1 << SELECTOR_WIDTHS[selector]) - 1
        )
    escape_idx = np.flatnonzero(selectors == ESCAPE_SELECTOR)
    values[starts[escape_idx]] |= words[escape_idx] << PAYLOAD_BITS
    return values
