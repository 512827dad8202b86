"""Sample overlapping sources to meet token targets with minimal document repetition.

A document may belong to several sources, so sampling each source independently would oversample the
shared documents. Documents are instead grouped by their source membership *pattern*. A minimum-cost
flow allocates the patterns' tokens to the targets, with each additional pass over a pattern costing
more than the last. Each pattern's allocation is then filled from its documents in seeded order.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.frames import (
    stage_with_row_ids,
    join_results_by_row_id,
    with_running_total,
)
from seatcast.runtime import create_small_df

Source = str | None
SourcePattern = tuple[Source, ...]

MAX_PATTERNS = 250_000
# Number of times the per-token cost increases during one pass over a pattern.
COST_STEPS_PER_PASS = 8
_PLAN_SCHEMA = "pattern long, length long, flow long, draws array<struct<source: string, upto: long>>"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


@dataclass(frozen=True)
class Corpus:
    """Staged documents with token counts, plus each membership pattern's key and token total."""

    table: DataFrame
    keys: dict[SourcePattern, int]
    sizes: dict[SourcePattern, int]

    @classmethod
    def of(
        cls, docs: DataFrame, sources: Column, size: Column, identity: Column
    ) -> "Corpus":
        """Build a corpus from documents, where ``sources`` is each one's array of source names.

        ``identity`` determines a document's position in the seeded order. A null name is a valid
        source, a null or empty array means no source, and a null or negative size counts as 0.
        Only one row per pattern is collected to the driver. Raises ``ValueError`` if there are more
        than ``MAX_PATTERNS`` patterns.
        """
        source_names = F.coalesce(sources.cast("array<string>"), F.array())
        source_names = F.array_sort(F.array_distinct(source_names))
        staged_df = stage_with_row_ids(
            docs,
            sources=source_names,
            pattern=F.xxhash64(F.to_json(source_names)),
            size=F.greatest(size.cast("long"), F.lit(0)),
            identity=F.xxhash64(identity),
        )
        totals_df = staged_df.groupBy("pattern", "sources").agg(F.sum("size"))
        pattern_rows = sorted(
            totals_df.limit(MAX_PATTERNS + 1).collect(), key=lambda row: row["pattern"]
        )
        if len(pattern_rows) > MAX_PATTERNS:
            raise ValueError(f"The sources overlap in more than {MAX_PATTERNS} ways")
        keys = {tuple(pattern): key for key, pattern, _ in pattern_rows}
        return cls(
            staged_df,
            keys,
            {tuple(pattern): tokens for _, pattern, tokens in pattern_rows},
        )

    @property
    def total(self) -> int:
        """The total token count, with each document counted once."""
        return sum(self.sizes.values())

    @property
    def source_sizes(self) -> dict[Source, int]:
        """The token count per source, sorted by name in code point order with null last."""
        sizes = Counter()
        for pattern, tokens in self.sizes.items():
            sizes.update(dict.fromkeys(pattern, tokens))
        return dict(
            sorted(sizes.items(), key=lambda entry: (entry[0] is None, entry[0]))
        )


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_passes: float,
) -> dict[Source, float]:
    """Allocate a token budget by weight, capping each source at ``max_passes`` times its size.

    Any excess is redistributed to the other sources. Sources without a positive weight get 0.
    """
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = budget * weights[source] / remaining_weight
        targets[source] = min(share, float(max_passes * sizes[source]))
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def route(
    sizes: Mapping[SourcePattern, int],
    targets: Mapping[Source, float],
    max_passes: float,
) -> dict[Source, Counter]:
    """Return the tokens allocated to each source from each pattern, as a min-cost max-flow.

    Uses successive shortest paths. Only the arcs that supply a pattern have a cost, so the shortest
    path always starts at the cheapest cost step with remaining capacity, and the result is the same
    for any increasing cost function. Targets may be only partly met if sources overlap too much.
    """
    demand = Counter({source: round(target) for source, target in targets.items()})
    flows = {source: Counter() for pattern in sizes for source in pattern}
    supplied, pruned = Counter(), set()
    for step in range(1, math.ceil(max_passes * COST_STEPS_PER_PASS) + 1):
        passes = min(step / COST_STEPS_PER_PASS, max_passes)
        for pattern, size in sizes.items():
            while (residual := math.floor(size * passes) - supplied[pattern]) and (
                path := _find_augmenting_path(pattern, flows, demand, pruned)
            ):
                end_source = path[-1][1]
                reverse_arcs = [(a[1], b[0]) for a, b in zip(path, path[1:])]
                amount = min(
                    residual,
                    demand[end_source],
                    *(flows[s][p] for s, p in reverse_arcs),
                )
                for supplier, source in path:
                    flows[source][supplier] += amount
                for source, supplier in reverse_arcs:
                    flows[source][supplier] -= amount
                supplied[pattern] += amount
                demand[end_source] -= amount
    return flows


def _find_augmenting_path(
    pattern: SourcePattern,
    flows: Mapping[Source, Counter],
    demand: Counter,
    pruned: set[Source],
) -> list[tuple[SourcePattern, Source]]:
    """Find a path from a pattern to a source with unmet demand, using breadth-first search.

    A saturated source on the path reroutes flow from one of its suppliers to the next source.
    Sources that cannot reach unmet demand never will, so they are added to ``pruned``. Returns an
    empty list if there is no path.
    """
    paths = [[(pattern, source)] for source in pattern if source not in pruned]
    visited = set(pattern)
    for path in paths:
        source = path[-1][1]
        if demand[source] > 0:
            return path
        for supplier in +flows[source]:
            unvisited = [
                other
                for other in supplier
                if other not in visited and other not in pruned
            ]
            visited.update(unvisited)
            paths.extend([*path, (supplier, other)] for other in unvisited)
    pruned.update(visited)
    return []


def sample_mixture(
    corpus: Corpus,
    targets: Mapping[Source, float],
    max_passes: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document so that every source approaches its target.

    Adds ``copies`` (at most ``max_passes``, rounded up), ``taken`` (the tokens in those copies) and
    ``drawn_for`` (the source each copy is attributed to). Documents are never split, so a source's
    allocation from a pattern is off by at most one document. Copy counts within a pattern differ by
    at most one. Duplicate rows are treated as separate documents. A zero-token document is sampled
    like its neighbors in the seeded order, unless its whole pattern has no tokens.
    """
    flows = route(corpus.sizes, targets, max_passes)
    plan_rows = []
    for pattern, key in corpus.keys.items():
        end_offsets = list(accumulate(flows[source][pattern] for source in pattern))
        plan_rows.append(
            (
                key,
                corpus.sizes[pattern],
                max(end_offsets, default=0),
                list(zip(pattern, end_offsets)),
            )
        )
    plan_df = create_small_df(corpus.table.sparkSession, plan_rows, _PLAN_SCHEMA)

    sort_key = F.xxhash64(F.lit(seed), "identity", "size").alias("lot")
    keyed_df = corpus.table.select("row_id", "pattern", "size", sort_key)
    cumulative_df = with_running_total(
        keyed_df, "pattern", ["lot", "row_id"], F.col("size")
    )

    # The flow cycles through the pattern's documents, sampling one each time it passes its midpoint.
    midpoint = F.col("through") - F.col("size") / 2
    length = F.col("length")
    copies = F.greatest(
        F.ceil(F.try_divide(F.col("flow") - midpoint, length)), F.lit(0)
    ).cast("int")

    def get_copy_source(_: Column, pass_idx: Column) -> Column:
        return F.get(
            F.filter("draws", lambda d: d["upto"] > pass_idx * length + midpoint), 0
        )["source"]

    sampled_df = cumulative_df.join(F.broadcast(plan_df), "pattern").select(
        "row_id",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        F.transform(F.array_repeat(F.lit(0), copies), get_copy_source).alias(
            "drawn_for"
        ),
    )
    return join_results_by_row_id(corpus.table, sampled_df)


def explode_copies(mixture_df: DataFrame) -> DataFrame:
    """Explode ``sample_mixture`` output to one row per copy, with its source in ``drawn_for``."""
    return mixture_df.withColumn("drawn_for", F.explode("drawn_for"))
