"""Extract the main text of web pages by removing the template lines they share with nearby pages.

Pages close to each other in a site's URL tree use the same template. Each page is compared with the
two pages on its host that have the nearest paths. Their lines are aligned by longest common
subsequence (LCS), and lines that match in both comparisons are removed. Only line hashes are sorted
and compared. A host may use several templates, so pages are grouped by their recurring last line.

Diffing cannot detect ads or comments that vary between pages, and does not work for a host with a
single page. A second pass therefore removes anything that the markup identifies as boilerplate.
"""

import json
import zlib
from collections.abc import Collection, Iterator, Sequence
from itertools import accumulate
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.llm.frames import (
    left_join_null_safe,
    with_running_total,
    stage,
    get_temp_column_name,
    utf8_bytes,
    with_struct_fields,
)
from seatcast.llm.html_lines import ARTICLE, BODY, PROSE_TAGS, Line, parse_lines

NUM_NEIGHBORS = 2
PAGES_PER_BLOCK = 64
# Captures the host, and the path with its query string.
_URL_PATTERN = (
    r"(?s)^\s*(?:[A-Za-z][\w+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    block_pages: int = PAGES_PER_BLOCK,
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, in order, separated by blank lines.

    Also adds ``shared_lines`` (indices of the lines shared with neighboring pages),
    ``n_differenced`` (lines removed as shared) and ``n_marked`` (lines then removed based on their
    markup). Paragraphs and headings inside an ``<article>`` are kept even if shared. A neighbor
    that contains all of the page's text is treated as a duplicate and ignored.

    Null or empty HTML yields empty text, and malformed HTML is parsed on a best-effort basis. A
    page with a null URL or no host has no neighbors. Rows with the same URL and HTML count as one
    page, and pages with equal paths are ordered by a hash of their HTML. Hosts of any size are
    processed in blocks of ``block_pages`` pages, which does not affect the result.
    """
    markup = utf8_bytes(html_col)
    url = F.coalesce(F.col(url_col), F.lit(""))
    join_keys = {"address": F.xxhash64(url), "version": F.xxhash64(markup)}
    outlines = pages.select(
        *(key.alias(name) for name, key in join_keys.items()),
        F.lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        F.arrow_udf(_build_outlines, "lines array<int>, is_text array<boolean>")(
            markup
        ).alias("outline"),
    )
    outlines = stage(outlines.where("host != ''").dropDuplicates(list(join_keys)))
    sort_cols = ["ending", "path", "version", "address"]
    ranked = with_running_total(
        _with_common_footer(outlines), "host", sort_cols, F.lit(1)
    )
    shared_lines = F.arrow_udf(_find_shared_lines, "array<int>")(
        "path", "outline", "nearby"
    )
    templates = _with_neighbor_pages(ranked, block_pages).select(
        *join_keys, shared_lines.alias("shared_lines")
    )

    # Parse and compress pages before the join to avoid shuffling raw HTML.
    compressed_col = get_temp_column_name(pages)
    parsed = pages.withColumn(
        compressed_col, F.arrow_udf(_parse_and_compress_lines, "binary")(markup)
    )
    joined = left_join_null_safe(parsed, stage(templates), **join_keys)
    joined = joined.withColumn("shared_lines", F.coalesce("shared_lines", F.array()))
    extract_udf = F.arrow_udf(
        _extract_text_batch, "text string, n_differenced int, n_marked int"
    )
    return with_struct_fields(joined, extract_udf(compressed_col, "shared_lines")).drop(
        compressed_col
    )


def _with_common_footer(pages: DataFrame) -> DataFrame:
    """Add ``ending``: the last line's hash, if a different page on the host also ends with it."""
    line_hashes = F.col("outline.lines")
    pages = pages.withColumn("last", F.try_element_at(line_hashes, F.lit(-1)))
    is_recurring = F.min(F.xxhash64(line_hashes)) != F.max(F.xxhash64(line_hashes))
    footers = pages.groupBy("host", "last").agg(
        F.when(is_recurring, F.col("last")).alias("ending")
    )
    return pages.join(stage(footers.dropna()), ["host", "last"], "left").drop("last")


def _with_neighbor_pages(pages: DataFrame, block_pages: int) -> DataFrame:
    """Add ``nearby``: the adjacent pages in path order. Blocks overlap to cover boundary pages."""

    def block_id(offset: int) -> Column:
        return F.floor((F.col("through") + offset) / block_pages)

    block_window = Window.partitionBy("host", "ending", "block").orderBy("through")
    neighbor = F.struct("path", "outline.lines")
    offsets = [
        sign * distance for distance in range(1, NUM_NEIGHBORS + 1) for sign in (1, -1)
    ]
    nearby = F.array_compact(
        F.array(*(F.lag(neighbor, offset).over(block_window) for offset in offsets))
    )
    replicated = pages.withColumn(
        "block",
        F.explode(F.sequence(block_id(-NUM_NEIGHBORS), block_id(NUM_NEIGHBORS))),
    )
    return replicated.withColumn("nearby", nearby).where(F.col("block") == block_id(0))


def _parse_pages(markups: pa.Array) -> Iterator[list[Line]]:
    return (parse_lines(markup.as_py().decode(errors="replace")) for markup in markups)


def _build_outlines(markups: pa.Array) -> pa.Array:
    """Return each page's line hashes, with flags for the lines that could be main text."""
    outlines = [
        {
            "lines": [zlib.crc32(line.text.encode()) >> 1 for line in lines],
            "is_text": [line.zone >= BODY for line in lines],
        }
        for lines in _parse_pages(markups)
    ]
    fields = {"lines": pa.list_(pa.int32()), "is_text": pa.list_(pa.bool_())}
    return pa.array(outlines, pa.struct(fields))


def _find_shared_lines(
    places: pa.Array, outlines: pa.Array, nearby: pa.Array
) -> pa.Array:
    shared_lines = [
        _find_template_lines(*(field.as_py() for field in page))
        for page in zip(places, outlines, nearby)
    ]
    return pa.array(shared_lines, pa.list_(pa.int32()))


def _find_template_lines(path: str, outline: dict, nearby: list[dict]) -> list[int]:
    """Return the indices of the lines that a page shares with all of its nearest neighbors."""
    text_indices = {
        index for index, is_text in enumerate(outline["is_text"]) if is_text
    }
    neighbors = sorted(
        nearby, key=lambda neighbor: -len(commonprefix([path, neighbor["path"]]))
    )
    alignments = []
    for neighbor in neighbors:
        shared_indices = set(
            longest_common_subsequence(outline["lines"], neighbor["lines"])
        )
        if neighbor["lines"] and not text_indices <= shared_indices:
            alignments.append(shared_indices)
        if len(alignments) == NUM_NEIGHBORS:
            break
    return sorted(set.intersection(*alignments)) if alignments else []


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common = set(left) & set(right)
    indices = [index for index, value in enumerate(left) if value in common]
    left, right = (
        [value for value in values if value in common] for values in (left, right)
    )
    return [indices[index] for index in _hirschberg_align(left, right)]


def _hirschberg_align(left: list[int], right: list[int]) -> list[int]:
    """Align two sequences with Hirschberg's algorithm, which avoids the full quadratic DP table."""
    if left == right:
        return list(range(len(left)))
    if len(left) <= 1 or not right:
        return [index for index, value in enumerate(left) if value in right]
    mid = len(left) // 2
    prefix_lengths = _compute_lcs_lengths(left[:mid], right)
    suffix_lengths = _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = max(
        range(len(right) + 1),
        key=lambda index: prefix_lengths[index] + suffix_lengths[index],
    )
    suffix_indices = _hirschberg_align(left[mid:], right[split:])
    return _hirschberg_align(left[:mid], right[:split]) + [
        mid + index for index in suffix_indices
    ]


def _compute_lcs_lengths(left: list[int], right: list[int]) -> list[int]:
    """Return the LCS length of ``left`` with each prefix of ``right``, using bit-parallel DP."""
    match_masks = dict.fromkeys(left, 0)
    for index, value in enumerate(right):
        if value in match_masks:
            match_masks[value] |= 1 << index
    row = full_mask = (1 << len(right)) - 1
    for value in left:
        matched = row & match_masks[value]
        row = ((row + matched) | (row - matched)) & full_mask
    return list(
        accumulate((bit == "0" for bit in f"{row:0{len(right)}b}"[::-1]), initial=0)
    )


def _parse_and_compress_lines(markups: pa.Array) -> pa.Array:
    serialized = (
        json.dumps(lines, ensure_ascii=False).encode()
        for lines in _parse_pages(markups)
    )
    return pa.array(
        [zlib.compress(payload, level=1) for payload in serialized], pa.binary()
    )


def _extract_text_batch(packed: pa.Array, shared_lines: pa.Array) -> pa.Array:
    pages = (
        [Line(*line) for line in json.loads(zlib.decompress(page.as_py()))]
        for page in packed
    )
    results = [
        _extract_page_text(lines, set(indices.as_py()))
        for lines, indices in zip(pages, shared_lines)
    ]
    fields = {"text": pa.string(), "n_differenced": pa.int32(), "n_marked": pa.int32()}
    return pa.array(results, pa.struct(fields))


def _extract_page_text(
    lines: list[Line], shared_indices: Collection[int]
) -> tuple[str, int, int]:
    candidates = [
        line
        for index, line in enumerate(lines)
        if index not in shared_indices
        or (line.zone == ARTICLE and line.tag in PROSE_TAGS)
    ]
    main_lines = _select_main_region([line for line in candidates if line.zone >= BODY])
    return (
        "\n\n".join(line.text for line in main_lines),
        len(lines) - len(candidates),
        len(candidates) - len(main_lines),
    )


def _select_main_region(lines: list[Line]) -> list[Line]:
    """Return the ``<article>`` (or else ``<main>``) lines and headline, or else all lines."""
    best_zone = max((line.zone for line in lines), default=BODY)
    has_headline = any(line.tag == "h1" and line.zone == best_zone for line in lines)
    return [
        line
        for line in lines
        if line.zone == best_zone or (line.tag == "h1" and not has_headline)
    ]
