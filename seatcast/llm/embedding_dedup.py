"""Exact cosine similarity self-join using the pigeonhole principle on subspaces.

Two unit vectors with cosine ``c`` are at squared distance ``2 - 2c``. A random rotation spreads
that distance evenly, and the rotated coordinates are split into low-dimensional *subspaces*. Each
subspace gets a share of the distance budget proportional to its dimension, so a linked pair is
within budget in at least one. Each subspace is range-joined on a grid, and the candidate pairs are
verified against the original vectors.

A pair is assigned to the first subspace whose budget it meets and, within it, to the cell that
contains its midpoint. The union of the candidates therefore needs no shuffle and every link is
counted once. Exact duplicates, and near-duplicates close to a common original, take linear time
regardless of how many there are.

Full vectors are only shuffled to cells where they have a candidate. The range join first runs on
*sketches*: two bytes per coordinate of the subspace and of the first few subspaces (the *head*).
Sketches are partitioned by the *regions* of a coarser grid, whose tasks compute the cells locally
and emit each vector that has a candidate in a cell. Sketch distance is a lower bound on vector
distance, so this prefilter has no false negatives.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.arrow import to_matrix
from seatcast.functions.ragged import iter_cache_slices
from seatcast.llm import links
from seatcast.llm.arrays import (
    get_binary_buffers,
    distinct,
    counts_to_offsets,
    mix_hash64,
)
from seatcast.llm.frames import left_join_null_safe, digest, map_groups, stage
from seatcast.llm.links import Tally, get_tile_ranges

# Unit vectors and the rotation matrix are quantized to _STEP, and rotated coordinates to
# _POINT_STEP. Their dot products are then exact in double precision, so all tasks assign a pair to
# the same subspace and cell.
_STEP, _POINT_STEP = 2.0**-24, 2.0**-14
_COORDINATE_DTYPE = np.dtype("<i2")
# Extra head coordinates beyond those that the distance budget uses up. This many are enough to
# filter out nearly all unrelated pairs.
_HEAD_MARGIN = 12
_VALUES_PER_BATCH = 1 << 21
_CELL = ["group", "subspace", "cell"]
_REGION = ["group", "subspace", "region"]
_CELL_ASSIGNMENT_SCHEMA = (
    "node long, group long, halvings long, subspace long, cell long"
)
_POINTS_SCHEMA = (
    "node long, group long, halvings long, length int, head long, cell long, coordinates binary,"
    " regions array<struct<subspace long, region long>>"
)


def _quantize(values: np.ndarray, step: float = _STEP) -> np.ndarray:
    return np.round(values / step) * step


@dataclass(frozen=True)
class Subspace:
    """A slice of the rotated coordinates, with its squared-distance budget and typical spread."""

    axes: slice
    budget: float
    spread: float

    def cell_widths(self, depth: int) -> list[float]:
        """Return the cell width along each split axis after ``depth`` round-robin halvings."""
        num_axes = self.axes.stop - self.axes.start
        split_counts = [
            math.ceil((depth - axis) / num_axes) for axis in range(min(num_axes, depth))
        ]
        return [
            max(4 * self.spread / 2**count, 1.01 * math.sqrt(self.budget))
            for count in split_counts
        ]

    def cells_of(self, points: np.ndarray, depth: int) -> np.ndarray:
        """Return the key of the cell that contains each point of this subspace."""
        cell = np.zeros(len(points), np.int64)
        for axis, width in enumerate(self.cell_widths(depth)):
            cell = _hash_child_cell(cell, np.floor(points[:, axis] / width))
        return cell

    def cells_near(
        self, points: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) for each point's own cell, then others that could hold a pair's midpoint."""
        row = np.arange(len(points))
        cell = np.zeros(len(points), np.int64)
        slack = np.full(len(points), 1.001 * self.budget / 4)
        for axis, width in enumerate(self.cell_widths(depth)):
            position = points[row, axis] / width
            bin_idx = np.floor(position)
            boundary = np.round(position)
            remaining = slack - ((position - boundary) * width) ** 2
            is_near = remaining >= 0
            adjacent_idx = np.where(boundary > bin_idx, bin_idx + 1, bin_idx - 1)
            cell = np.r_[
                _hash_child_cell(cell, bin_idx),
                _hash_child_cell(cell[is_near], adjacent_idx[is_near]),
            ]
            row = np.r_[row, row[is_near]]
            slack = np.r_[slack, remaining[is_near]]
        return row, cell

    def close_pairs(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row pairs ``a < b`` within the budget, from two ascending index arrays."""
        squared_norms = np.einsum("ij,ij->i", points, points)
        lhs = np.c_[points, np.ones(len(points))]
        rhs = np.c_[2 * points, -squared_norms][right]
        for left_chunk in (
            left[chunk]
            for chunk in iter_cache_slices(len(left), len(right), batch_size)
        ):
            right_start = right.searchsorted(left_chunk[0])
            is_close = (
                lhs[left_chunk] @ rhs[right_start:].T
                >= squared_norms[left_chunk, None] - self.budget
            )
            a, b = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            a, b = left_chunk[a], right[right_start + b]
            if (is_ordered := a < b).any():
                yield a[is_ordered], b[is_ordered]


def _hash_child_cell(cell: np.ndarray, index: np.ndarray) -> np.ndarray:
    return mix_hash64(cell.view(np.uint64) + 1).view(np.int64) + index.astype(np.int64)


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and partitioning settings. Only ``threshold`` affects results.

    Grids target ``cell_rows`` vectors per cell, and a region spans ``2**region_halvings`` cells.
    Oversized cells and regions are compared in tiles. In each subspace a sketch is replicated to
    its own region and to nearby ones; the fan-out grows as a larger table makes the grid finer.
    """

    threshold: float = 0.98
    subspace_length: int = 8
    cell_rows: int = 1024
    seed: int = 0
    region_halvings: int = 5
    _rotations: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """L2-normalize the vectors and apply the random rotation for their dimension."""
        length = vectors.shape[1]
        if length not in self._rotations:
            gaussian = np.random.default_rng(self.seed).normal(size=(length, length))
            self._rotations[length] = _quantize(np.linalg.qr(gaussian)[0])
        return _quantize(
            _quantize(_l2_normalize(vectors)) @ self._rotations[length], _POINT_STEP
        )

    def budget(self, length: int) -> float:
        """Return the maximum squared distance of linked vectors after rotation and quantization."""
        rounding_error = 4 * length * _STEP + math.sqrt(length) * _POINT_STEP
        return (math.sqrt(max(0.0, 2 - 2 * self.threshold)) + rounding_error) ** 2

    def subspaces(self, length: int) -> list[Subspace]:
        """Split ``length`` dimensions into subspaces, each with its share of the budget."""
        steps_per_axis = self.budget(length) / length / _POINT_STEP**2
        return [
            Subspace(
                slice(a, b),
                math.ceil(steps_per_axis * (b - a)) * _POINT_STEP**2,
                length**-0.5,
            )
            for a, b in pairwise([*range(0, length, self.subspace_length), length])
        ]

    def head(self, length: int) -> int:
        """Return the number of leading coordinates in every sketch, rounded up to whole subspaces."""
        min_coordinates = _HEAD_MARGIN + self.budget(length) * length
        return min(
            length,
            math.ceil(min_coordinates / self.subspace_length) * self.subspace_length,
        )


def find_near_duplicate_vectors(
    df: DataFrame,
    search: CosineSearchConfig = CosineSearchConfig(),
    within: str | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link all vectors whose cosine similarity, in double precision, meets the threshold.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest id
    in the row's connected component) and ``kept`` (whether the row has that id). If ``within`` is
    set, only rows with the same value in that column are compared.

    A vector has no links if it is null, empty or zero, if it contains a null or non-finite element,
    or if its ``within`` value is null. Vectors of different lengths never link. Duplicate rows link
    like any other identical vectors. Null ids are ignored in ``component_id`` and never kept.
    """
    vector = F.col(vector_col)
    label = F.col(within) if within else F.lit(0)
    is_valid = (
        label.isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
        & F.exists(vector, lambda x: x != 0)
    )
    content = F.struct(label.alias("label"), vector.alias("vector"))
    join_key = F.when(is_valid, digest(F.to_json(content)))
    keyed_df = df.select(
        F.col(id_col).alias("id"), join_key.alias("digest"), content.alias("content")
    )
    keyed_df = keyed_df.dropna(subset="digest").select("id", "digest", "content.*")
    nodes = links.build_distinct_nodes(keyed_df, "label", "vector")

    clusters = links.build_duplicate_clusters(nodes, _compute_link_stats(nodes, search))
    clusters = clusters.withColumnRenamed("class_id", "component_id")
    component_id = F.coalesce("component_id", id_col)
    return left_join_null_safe(
        df, clusters.select("digest", "n_links", "component_id"), digest=join_key
    ).withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": component_id,
            "kept": F.coalesce(component_id == F.col(id_col), F.lit(False)),
        }
    )


def _compute_grid_depth(vector_count: Column, cell_rows: int) -> Column:
    return F.greatest(F.ceil(F.log2(vector_count / cell_rows)), F.lit(0))


def _compute_link_stats(nodes: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """Compute link statistics for all cells, using the first subspace to detect dense clusters."""
    points = _project_nodes(nodes, search)
    vectors = nodes.select("node", "copies", "vector")
    row_load = F.lit(1 / (2 * search.cell_rows))
    cell_keys = ["group", "cell"]
    cell_sizes = points.groupBy(*cell_keys).agg(
        F.min("node").alias("core"),
        F.count("*").alias("size"),
        F.ceil(F.sum(row_load)).alias("blocks"),
    )
    hot_cell_nodes = points.select("node", *cell_keys).join(
        stage(cell_sizes.where("blocks > 1")), cell_keys
    )
    cores = links.find_core_members(
        hot_cell_nodes.join(vectors, "node"), partial(_is_near_median, search)
    )
    candidate_cells = _find_candidate_cells(
        points.join(cores.drop("copies"), "node", "left"), search
    )
    members = links.dealt(
        candidate_cells.join(cores.drop("copies"), "node", "left"), _CELL, row_load
    )

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        return _exact_links(tile, search)

    tile_stats = _map_tiles(
        members.join(vectors, "node"), _CELL, verify_tile, links.LINK_STATS_SCHEMA
    )
    return tile_stats.union(links.compute_core_link_stats(cores))


def _map_tiles(
    members: DataFrame, keys: list[str], func: Callable, schema: str
) -> DataFrame:
    def process_tiles(
        tiles: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield pa.concat_batches([func(tiles[a:b]) for a, b in pairwise(bounds)])

    return map_groups(
        links.replicate_to_tiles(members),
        [*keys, *links.TILE_KEYS],
        process_tiles,
        schema,
        ["block"],
    )


def _project_nodes(nodes: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """Compute each node's rotated ``coordinates``, first-subspace ``cell`` and ``regions``."""
    nodes = nodes.withColumn("length", F.size("vector"))
    groups = nodes.groupBy("label", "length").agg(
        F.min("node").alias("group"),
        _compute_grid_depth(F.count("*"), search.cell_rows).alias("halvings"),
    )
    grouped_nodes = nodes.join(stage(groups), ["label", "length"])

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.stack(
                [batch["length"].to_numpy(), batch["halvings"].to_numpy()], axis=1
            )
            for shape in np.unique(shapes, axis=0):
                yield _project_batch(
                    batch.filter((shapes == shape).all(axis=1)), search, *shape.tolist()
                )

    inputs = grouped_nodes.select("node", "group", "halvings", "length", "vector")
    return stage(inputs.mapInArrow(project_batches, _POINTS_SCHEMA))


def _project_batch(
    nodes: pa.RecordBatch, search: CosineSearchConfig, length: int, depth: int
) -> pa.RecordBatch:
    points = search.rotated(_to_scaled_vectors(nodes))
    subspaces = search.subspaces(length)
    region_depth = max(depth - search.region_halvings, 0)
    rows, regions = zip(
        *(
            subspace.cells_near(points[:, subspace.axes], region_depth)
            for subspace in subspaces
        )
    )
    subspace_idx = np.arange(len(rows)).repeat(list(map(len, rows)))
    rows = np.concatenate(rows)
    region_entries = pa.record_batch(
        {"subspace": subspace_idx, "region": np.concatenate(regions)}
    )
    region_entries = region_entries.take(rows.argsort(kind="stable")).to_struct_array()
    new_columns = {
        "head": np.full(len(nodes), search.head(length)),
        "cell": subspaces[0].cells_of(points[:, subspaces[0].axes], depth),
        "coordinates": [
            point.tobytes()
            for point in (points / _POINT_STEP).astype(_COORDINATE_DTYPE)
        ],
        "regions": pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(rows)), region_entries
        ),
    }
    passthrough = nodes.drop_columns("vector")
    return pa.record_batch(
        dict(zip(passthrough.column_names, passthrough.columns)) | new_columns
    )


def _find_candidate_cells(points: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """Return a row for each node and cell in which the sketch prefilter finds it a candidate."""

    def slice_coordinates(offset: Column, count: Column) -> Column:
        start, size = (
            (n * _COORDINATE_DTYPE.itemsize).cast("int") for n in (offset, count)
        )
        return F.substring("coordinates", start + 1, size)

    head = F.col("head")
    subspace_start = F.col("subspace") * search.subspace_length
    tail_length = F.when(subspace_start >= head, search.subspace_length).otherwise(0)
    sketch = F.concat(
        slice_coordinates(F.lit(0), head),
        slice_coordinates(subspace_start, tail_length),
    )
    sketches = points.select("*", F.inline("regions")).select(
        *_REGION, "node", "core", "halvings", "length", sketch.alias("sketch")
    )
    # A region also receives sketches from adjacent regions, so size each block for several regions.
    row_load = F.lit(1 / (8 * search.cell_rows * 2**search.region_halvings))
    members = links.dealt(sketches, _REGION, row_load)
    return stage(
        _map_tiles(
            members,
            _REGION,
            partial(_find_tile_candidates, search),
            _CELL_ASSIGNMENT_SCHEMA,
        ).distinct()
    )


def _to_scaled_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Return float64 vectors, scaled by a power of two so squaring cannot overflow or underflow."""
    vectors = to_matrix(batch["vector"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _is_near_median(
    search: CosineSearchConfig, members: pa.RecordBatch, sample: pa.RecordBatch
) -> np.ndarray:
    """Return a mask of members within half the threshold angle of the sample's median direction."""
    median = np.median(_l2_normalize(_to_scaled_vectors(sample)), axis=0)
    min_cosine = math.sqrt((1 + search.threshold) / 2) + 1e-9
    return _l2_normalize(
        _to_scaled_vectors(members)
    ) @ median > min_cosine * np.linalg.norm(median)


def _squared_distances(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    diffs = points[a] - points[b]
    return np.einsum("ij,ij->i", diffs, diffs)


@dataclass(frozen=True)
class _GridCell:
    """A cell of a subspace's grid, with the ``earlier`` subspaces whose coordinates are available."""

    subspace: Subspace
    earlier: list[Subspace]
    halvings: int
    key: int

    def candidates(
        self,
        points: np.ndarray,
        all_coords: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs assigned to this cell, given the subspace's and all available coordinates."""
        batch_size = _VALUES_PER_BATCH // all_coords.shape[1]
        for a, b in self.subspace.close_pairs(points, left, right, batch_size):
            for other in self.earlier:
                over_budget = (
                    _squared_distances(all_coords[:, other.axes], a, b) > other.budget
                )
                a, b = a[over_budget], b[over_budget]
            in_cell = (
                self.subspace.cells_of((points[a] + points[b]) / 2, self.halvings)
                == self.key
            )
            yield a[in_cell], b[in_cell]


def _find_tile_candidates(
    search: CosineSearchConfig, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Range-join a region tile's sketches per cell and return each (node, cell) with a candidate."""
    subspace_idx, depth, length = (
        tile[name][0].as_py() for name in ("subspace", "halvings", "length")
    )
    (*earlier, subspace), head = search.subspaces(length)[
        : subspace_idx + 1
    ], search.head(length)
    earlier = [other for other in earlier if other.axes.stop <= head]
    axes = subspace.axes if subspace.axes.start < head else slice(head, None)
    sketches = (
        get_binary_buffers(tile["sketch"])[0]
        .view(_COORDINATE_DTYPE)
        .reshape(len(tile), -1)
    )
    core_ids, (left, right) = tile["core"].fill_null(-1).to_numpy(), get_tile_ranges(
        tile
    )

    rows, cell_keys = subspace.cells_near(sketches[:, axes] * _POINT_STEP, depth)
    order = np.lexsort((rows, cell_keys))
    rows, cell_keys, has_candidate = (
        rows[order],
        cell_keys[order],
        np.zeros(len(rows), bool),
    )
    for start, end in pairwise(counts_to_offsets(distinct(cell_keys)[1])):
        row_idx = rows[start:end]
        cell = _GridCell(subspace, earlier, depth, cell_keys[start])
        coords = sketches[row_idx] * _POINT_STEP
        cell_cores = core_ids[row_idx]
        for sides in _iter_comparison_blocks(
            row_idx < left.stop, row_idx >= right.start, cell_cores
        ):
            for a, b in cell.candidates(coords[:, axes], coords, *sides):
                is_candidate = _squared_distances(coords, a, b) <= search.budget(length)
                is_candidate &= (cell_cores[a] != cell_cores[b]) | (cell_cores[a] < 0)
                has_candidate[start + a[is_candidate]] = has_candidate[
                    start + b[is_candidate]
                ] = True
    assignments = tile.select(["node", "group", "halvings", "subspace"]).take(
        rows[has_candidate]
    )
    return assignments.append_column("cell", pa.array(cell_keys[has_candidate]))


def _iter_comparison_blocks(
    left: np.ndarray, right: np.ndarray, core_ids: np.ndarray
) -> Iterator[tuple]:
    """Yield row index arrays covering all left-right pairs except those within the largest core."""
    unique_ids, sizes = distinct(core_ids[core_ids >= 0])
    in_largest_core = np.isin(core_ids, unique_ids[sizes.argsort()[-1:]])
    for sides in (left & ~in_largest_core, right), (
        left & in_largest_core,
        right & ~in_largest_core,
    ):
        if all(map(np.any, sides)):
            yield tuple(map(np.flatnonzero, sides))


def _exact_links(tile: pa.RecordBatch, search: CosineSearchConfig) -> pa.RecordBatch:
    """Range-join one tile in its subspace and verify its candidates by exact cosine similarity."""
    subspace_idx, cell_key, depth = (
        tile[name][0].as_py() for name in ("subspace", "cell", "halvings")
    )
    vectors = _to_scaled_vectors(tile)
    norms = np.linalg.norm(vectors, axis=1)
    rotated = search.rotated(vectors)
    *earlier, subspace = search.subspaces(vectors.shape[1])[: subspace_idx + 1]
    cell = _GridCell(subspace, earlier, depth, cell_key)
    link_stats = Tally.of(tile)
    sides = (np.arange(side.start, side.stop) for side in get_tile_ranges(tile))
    for a, b in cell.candidates(rotated[:, subspace.axes], rotated, *sides):
        cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
        link_stats.add(a[cosines >= search.threshold], b[cosines >= search.threshold])
    return link_stats.rows()
