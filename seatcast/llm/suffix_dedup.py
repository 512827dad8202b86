"""Exact substring deduplication using suffix arrays and longest-previous-factor (LPF) arrays.

A *window* is the first ``length`` bytes of a suffix. A global suffix array would be many times the
size of the corpus, so it is built in independent buckets and only where duplicates are possible:

1. A window's *anchor* is its minimizer: the minimum hash of its short substrings. Equal windows
   have equal anchors, so bucketing by anchor loses no matches. Adjacent windows usually share an
   anchor and are grouped into a *segment*.
2. Segments whose anchor is unique in the corpus contain no duplicates and are skipped. Identical
   segments are deduplicated, with the first occurrence as their representative.
3. Buckets that are still too large for a task are repartitioned by longer anchors, and finally by
   whole windows.
4. The suffixes in each bucket are sorted. A suffix's longest earlier match is with the nearest
   preceding or following suffix that has a smaller position (Crochemore and Ilie, 2008).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.arrays import (
    get_binary_buffers,
    iter_weighted_slices,
    expand_counts,
    hash_spans,
)
from seatcast.llm.frames import (
    left_join_null_safe,
    map_groups,
    stage,
    utf8_bytes,
    with_struct_fields,
)
from seatcast.llm.text import iter_text_chunks
from seatcast.runtime import union_by_name

MIN_REPEAT_BYTES = 200
SUFFIXES_PER_BUCKET = 100_000
_SORT_BATCH_SIZE = 8_000
_WINDOWS_PER_FRAGMENT = 1 << 18

# Sort key for documents. A fragment is the slice of a document starting at byte offset ``base``.
_DOCUMENT_KEYS = ["owner", "fingerprint"]
_FRAGMENT_KEYS = [*_DOCUMENT_KEYS, "base"]
_SEGMENTS_SCHEMA = (
    "owner long, fingerprint long, base int, start int, windows int,"
    " anchor long, variant long, recurs boolean"
)
_SPANS_SCHEMA = "owner long, fingerprint long, start int, end int, seen_before boolean"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs earlier.

    "Earlier" means in a document with a smaller integer id, or at a smaller offset in the same
    document. If ``keep_first`` is false, the first occurrence is removed too. Matches may overlap,
    never cross documents and are computed on the original input. ``bucket_suffixes`` limits memory
    use and does not affect the result.

    Adds ``removed_spans`` (maximal byte ranges, ``end`` exclusive), ``kept_bytes`` and
    ``kept_text``, in which partially removed characters are replaced with U+FFFD.

    Texts that are null, empty or shorter than ``min_bytes`` lose no bytes. Null ids sort last, and
    ties on id are broken by text hash. Rows with the same id and text share a position: they count
    as duplicates of each other, but neither counts as earlier.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    content = utf8_bytes(text_col)
    join_keys = {
        "owner": F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)),
        "fingerprint": F.xxhash64(content),
    }
    texts = docs.select(
        *(key.alias(name) for name, key in join_keys.items()), content.alias("content")
    )
    spans = _find_repeated_spans(
        _split_into_fragments(texts, min_bytes), min_bytes, bucket_suffixes
    )
    if keep_first:
        spans = spans.where("seen_before")
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
        "removed_spans"
    )
    docs_with_spans = left_join_null_safe(
        docs, stage(spans.groupBy(*_DOCUMENT_KEYS).agg(sorted_spans)), **join_keys
    )
    remove_udf = F.arrow_udf(
        _remove_spans,
        "removed_spans array<struct<start: int, end: int>>, kept_bytes binary",
    )
    result = with_struct_fields(docs_with_spans, remove_udf(content, "removed_spans"))
    return result.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _split_into_fragments(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded-size fragments that overlap so each window is in exactly one."""
    last_start = F.length("content") - length
    bases = F.explode(F.sequence(F.lit(0), last_start, F.lit(_WINDOWS_PER_FRAGMENT)))
    fragment = F.substring(
        "content", F.col("base") + 1, F.lit(_WINDOWS_PER_FRAGMENT + length - 1)
    )
    return (
        texts.where(last_start >= 0)
        .withColumn("base", bases)
        .withColumn("content", fragment)
    )


def _find_repeated_spans(
    fragments: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    """Return possibly overlapping spans of repeated windows, flagging those that occur earlier."""
    duplicate_spans, sortable_segments = [], []
    for anchor_bytes in sorted({max(1, length // 6), length - length // 10, length}):
        segments = _find_candidate_segments(fragments, length, anchor_bytes)
        variants = stage(
            segments.groupBy("anchor", "variant", "windows").agg(
                F.count("*").alias("copies"), F.min(_position_key()).alias("first")
            )
        )
        duplicate_spans.append(
            _find_duplicate_segment_spans(segments, variants, length)
        )
        first_occurrences = _with_content(variants, fragments, length)
        is_sortable = (F.col("bucket_size") <= bucket_suffixes) | F.lit(
            anchor_bytes == length
        )
        sortable_segments.append(first_occurrences.where(is_sortable))
        fragments = first_occurrences.where(~is_sortable).select(
            *_DOCUMENT_KEYS, F.col("start").alias("base"), "content"
        )
        if not fragments.count():
            break
    # Sorting by variant hash randomizes the order of equal suffixes, keeping LPF searches short.
    find_matches = partial(_find_matching_spans, length=length)
    matches = map_groups(
        union_by_name(sortable_segments),
        ["anchor"],
        find_matches,
        _SPANS_SCHEMA,
        order=["variant"],
    )
    return union_by_name([matches, *duplicate_spans])


def _position_key() -> Column:
    return F.struct(*_DOCUMENT_KEYS, "start", "base")


def _find_candidate_segments(
    fragments: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, without shuffling any text."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["content"]):
                yield _split_into_segments(batch[chunk], length, anchor_bytes)

    segments = fragments.mapInArrow(segment_batches, _SEGMENTS_SCHEMA)
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + F.col("recurs").cast("int")).alias("uses")
    )
    repeated_anchors = stage(anchor_counts.where("uses > 1").select("anchor"))
    return stage(segments.drop("recurs").join(repeated_anchors, "anchor", "left_semi"))


def _find_duplicate_segment_spans(
    segments: DataFrame, variants: DataFrame, length: int
) -> DataFrame:
    """Return a span for every occurrence of a duplicated segment."""
    duplicates = variants.where("copies > 1").select("anchor", "variant", "first")
    return segments.join(duplicates, ["anchor", "variant"]).select(
        *_DOCUMENT_KEYS,
        "start",
        (F.col("start") + F.col("windows") + length - 1).alias("end"),
        (_position_key() != F.col("first")).alias("seen_before"),
    )


def _with_content(variants: DataFrame, fragments: DataFrame, length: int) -> DataFrame:
    """Return each segment's first occurrence with its bytes and its bucket's suffix count."""
    bucket_sizes = stage(
        variants.groupBy("anchor").agg(F.sum("windows").alias("bucket_size"))
    )
    segment_struct = F.struct("start", "windows", "anchor", "variant", "bucket_size")
    by_fragment = (
        variants.join(bucket_sizes, "anchor")
        .select("*", "first.*")
        .groupBy(*_FRAGMENT_KEYS)
    )
    by_fragment = by_fragment.agg(F.collect_list(segment_struct).alias("pieces"))
    joined = fragments.dropDuplicates(_FRAGMENT_KEYS).join(by_fragment, _FRAGMENT_KEYS)
    segment_content = F.substring(
        "content", F.col("start") - F.col("base") + 1, F.col("windows") + length - 1
    )
    exploded = joined.select(*_FRAGMENT_KEYS, "content", F.inline("pieces"))
    return stage(exploded.withColumn("content", segment_content).drop("base"))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_into_segments(
    fragments: pa.RecordBatch, length: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Split fragments into runs of at most ``length`` windows that share an anchor.

    ``variant`` is the hash of the segment's bytes.
    """
    data, offsets = get_binary_buffers(fragments["content"])
    hashes = hash_spans(data, slice(0, -anchor_bytes), slice(anchor_bytes, None))
    anchors = _sliding_minimum(hashes, length - anchor_bytes + 1)

    is_boundary = np.r_[True, anchors[1:] != anchors[:-1], True]
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - length + 1] = True
    bounds = np.flatnonzero(is_boundary)
    run_idx, segment_idx = expand_counts(-(-np.diff(bounds) // length))
    begin = bounds[run_idx] + segment_idx * length
    end = np.minimum(begin + length, bounds[run_idx + 1])
    row_idx = np.searchsorted(offsets, begin, "right") - 1
    in_bounds = begin + length <= offsets[row_idx + 1]
    begin, end, row_idx = begin[in_bounds], end[in_bounds], row_idx[in_bounds]

    # A segment can only contain equal windows if a window before its last starts with the anchor.
    anchor_starts = np.flatnonzero(hashes[: len(anchors)] == anchors)
    view = memoryview(data)
    byte_ranges = zip(begin.tolist(), (end + length - 1).tolist())
    variants = np.array(
        [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in byte_ranges], np.uint64
    )
    fragment_keys = {
        name: fragments[name].to_numpy()[row_idx] for name in _FRAGMENT_KEYS
    }
    return pa.record_batch(
        {
            **fragment_keys,
            "start": (fragment_keys["base"] + begin - offsets[row_idx]).astype(
                np.int32
            ),
            "windows": (end - begin).astype(np.int32),
            "anchor": anchors[begin].view(np.int64),
            "variant": variants.view(np.int64),
            "recurs": np.searchsorted(anchor_starts, end - 1)
            > np.searchsorted(anchor_starts, begin),
        }
    )


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the given suffixes by their first ``depth`` bytes; return the order and the LCP array.

    The longest-common-prefix (LCP) array holds, in sorted order, how many of those bytes each
    suffix shares with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    sort_keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(sort_keys).to_numpy().astype(np.intp)
    prefixes = prefixes[order]
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1)


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position."""
    previous = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp)
    while len(active := active[positions[previous[active]] > positions[active]]):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] > 0]
    return min_lcp


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return, in sorted order, each suffix's maximum LCP with a suffix at a smaller position."""
    left_lcp = _lcp_with_previous_smaller(positions, lcp)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], np.r_[0, lcp[:0:-1]])
    return np.maximum(left_lcp, right_lcp[::-1])


def _find_matching_spans(
    buckets: pa.RecordBatch, bounds: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans of consecutive windows that have a duplicate in their bucket."""
    for chunk in iter_weighted_slices(
        buckets["bucket_size"].to_numpy()[bounds[:-1]], _SORT_BATCH_SIZE
    ):
        segments = buckets[bounds[chunk.start] : bounds[chunk.stop]]
        doc_id, fingerprint, start = (
            segments[name].to_numpy() for name in (*_DOCUMENT_KEYS, "start")
        )
        data, offsets = get_binary_buffers(segments["content"])
        segment_idx, window_idx = expand_counts(segments["windows"].to_numpy())
        positions = (
            np.lexsort((start, fingerprint, doc_id)).argsort()[segment_idx] * length
            + window_idx
        )

        order, lcp = build_suffix_array(data, offsets[segment_idx] + window_idx, length)
        occurs_earlier, occurs_later = np.empty((2, len(order)), bool)
        occurs_earlier[order] = (
            longest_previous_factors(positions[order], lcp) >= length
        )
        occurs_later[order] = longest_previous_factors(-positions[order], lcp) >= length

        is_repeated = occurs_earlier | occurs_later
        run_starts = np.flatnonzero(
            (window_idx == 0)
            | np.r_[True, np.diff(is_repeated) | np.diff(occurs_earlier)]
        )
        run_lengths = np.diff(run_starts, append=len(window_idx))
        span_starts = start[segment_idx[run_starts]] + window_idx[run_starts]
        spans = {
            "owner": doc_id[segment_idx[run_starts]],
            "fingerprint": fingerprint[segment_idx[run_starts]],
            "start": span_starts.astype(np.int32),
            "end": (span_starts + run_lengths + length - 1).astype(np.int32),
            "seen_before": occurs_earlier[run_starts],
        }
        yield pa.record_batch(spans).filter(is_repeated[run_starts])


def _remove_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Merge each text's sorted spans into maximal ranges and concatenate the remaining bytes."""
    removed_spans, kept_bytes = [], []
    for content, spans in zip(contents, span_lists):
        content, merged, parts = content.as_py(), [], []
        for span in spans.as_py() or ():
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                parts.append(
                    content[merged[-1]["end"] if merged else 0 : span["start"]]
                )
                merged.append(span)
        removed_spans.append(merged)
        kept_bytes.append(
            b"".join([*parts, content[merged[-1]["end"] if merged else 0 :]])
        )
    columns = [
        pa.array(removed_spans, span_lists.type),
        pa.array(kept_bytes, contents.type),
    ]
    return pa.StructArray.from_arrays(columns, ["removed_spans", "kept_bytes"])
