"""Graph traversals over an edge table with the columns `src` and `dst`.

Each runs until convergence, so cycles and paths of any length are handled. Every iteration is
materialized to the shared scratch directory, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from trustgauge.functions.columns import null_to_zero
from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import materialize, materialize_measured

_STEPS_PER_ITERATION = 4
_DEEP_SEARCH_MIN_HOPS = 16
_MAX_SHORTCUTS_PER_EDGE = 16


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(col("src") != col("dst"))


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the `component` it merges into.

    Each node chooses the lowest-hash node among itself and its neighbours, then merges into that node's choice.
    A node with a single neighbour always uses that neighbour's choice, so a star of any size contracts in one step.
    """
    endpoint = explode(array("src", "dst"))
    neighbour = when(col("near") != col("node"), col("near"))
    only_neighbour = when(F.min(neighbour) == F.max(neighbour), F.min(neighbour))
    min_hash_node = F.min(struct(xxhash64("near", lit(seed)), "near"))["near"]
    choices = (
        edges.withColumn("node", endpoint)
        .withColumn("near", endpoint)
        .groupBy("node")
        .agg(
            min_hash_node.alias("choice"),
            coalesce(only_neighbour, min_hash_node).alias("guide"),
        )
    )
    merge_targets = choices.select("node", "choice").toDF("guide", "component")
    return lookup_join(choices, merge_targets, ["guide"]).select("node", "component")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its component and return the distinct edges between components."""
    edges = _drop_self_loops(edges)
    for endpoint in ("src", "dst"):
        labelled = lookup_join(
            edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = labelled.drop(endpoint).withColumnRenamed("component", endpoint)
    undirected = edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return _drop_self_loops(undirected).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of an undirected graph. Pass isolated nodes as self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges towards its
    lowest-hash neighbour, with a new hash seed per iteration. The graph shrinks by a constant fraction per
    iteration regardless of topology. Each component is labelled with one of its nodes.
    """
    mappings: list[DataFrame] = []
    for iteration in count():
        mappings.append(materialize(_choose_merge_targets(edges, seed=iteration)))
        edges, stats = materialize_measured(
            _contract_edges(edges, mappings[-1]), size=F.count("*")
        )
        if not stats["size"]:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, labels.toDF("component", "final"), ["component"])
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    """Keep the shortest path for each (src, dst) pair."""
    return paths.groupBy("src", "dst").agg(F.min("hops").alias("hops"))


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Join each path to the `extensions` that start at its destination, returning (src, dst, hops)."""
    prefixes = paths.withColumnsRenamed({"dst": "via", "hops": "hops_to_via"})
    joined = prefixes.join(extensions.withColumnRenamed("src", "via"), "via")
    return joined.select("src", "dst", (col("hops_to_via") + col("hops")).alias("hops"))


def _double_shortcuts(
    shortcuts: DataFrame, stride: int, limit: int
) -> DataFrame | None:
    """Double the maximum shortcut length from `stride` hops. Return None if that adds no paths or more than `limit`."""
    longest = shortcuts.where(col("hops") == stride)
    in_degrees = longest.groupBy(col("dst").alias("via")).agg(
        F.count("*").cast("double").alias("arrivals")
    )
    out_degrees = shortcuts.groupBy(col("src").alias("via")).agg(
        F.count("*").alias("departures")
    )
    [new_path_count] = (
        in_degrees.join(out_degrees, "via")
        .agg(F.sum(col("arrivals") * col("departures")))
        .first()
    )
    if not new_path_count or new_path_count > limit:
        return None
    return materialize(
        _keep_shortest_paths(shortcuts.unionByName(_extend_paths(longest, shortcuts)))
    )


def _keep_nearest_source(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("node")
        .agg(F.min(struct("hops", "source")).alias("best"))
        .select("node", "best.*")
    )


def _expand_frontier(frontier: DataFrame, shortcuts: DataFrame) -> DataFrame:
    """Return the nodes one shortcut away from `frontier`, each with its nearest source along those paths."""
    expanded = lookup_join(
        shortcuts,
        frontier.withColumnsRenamed({"node": "src", "hops": "depth"}),
        ["src"],
        "inner",
    )
    return _keep_nearest_source(
        expanded.withColumns({"node": col("dst"), "hops": col("depth") + col("hops")})
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from `sources` (column `node`), returning (node, hops, source).

    Each node keeps only its nearest source (the smallest on ties), so no level is larger than the graph.
    Each iteration runs several steps, which avoids most of the writes. Deep searches double their stride
    as long as the number of shortcuts through unvisited nodes stays within the limit.
    """
    hops = col("hops")
    visited = sources.withColumns({"hops": lit(0), "source": col("node")})
    shortcuts = edges.withColumn("hops", lit(1))
    stride = 1
    depth = 0
    while True:
        levels = [visited]
        for _ in range(_STEPS_PER_ITERATION):
            levels.append(_expand_frontier(levels[-1].where(hops == depth), shortcuts))
            depth += stride
        visited, stats = materialize_measured(
            _keep_nearest_source(union_all(levels)), frontier=count_if(hops == depth)
        )
        if not stats["frontier"]:
            return visited
        if depth >= _DEEP_SEARCH_MIN_HOPS:
            to_unvisited = lookup_join(
                shortcuts,
                visited.select(col("node").alias("dst")),
                ["dst"],
                "left_anti",
            )
            if (
                doubled := _double_shortcuts(
                    to_unvisited, stride, _MAX_SHORTCUTS_PER_EDGE * edges.count()
                )
            ) is not None:
                shortcuts, stride = doubled, 2 * stride


def bit_parallel_bfs(
    sources: DataFrame,
    edges: DataFrame,
    max_start_hops: int = 0,
    from_all: bool = False,
) -> DataFrame:
    """Run many breadth-first searches at once, packing 64 into each row's bitmask (Then et al., VLDB 2015).

    A row of `sources` or of the result means that the searches in `mask` reach `node` after `hops`. The other columns
    identify the batch of 64 searches. The result contains each search's first visit to each node. `max_start_hops` is
    the maximum `hops` in `sources`. Each iteration materializes only its new levels.

    Set `from_all` when a search starts at every node. Discovered paths are then reused as shortcuts, up to a size limit.
    """
    keys = [
        column for column in sources.columns if column not in ("node", "hops", "mask")
    ]
    hops, mask = col("hops"), col("mask")
    prior_visits_window = (
        Window.partitionBy(*keys, "node")
        .orderBy("hops")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_visit_mask = mask.bitwiseAND(
        bitwise_not(null_to_zero(bit_or(mask).over(prior_visits_window)))
    )

    levels = [sources.where(hops == 0)]
    path_count = 0
    max_shortcuts = _MAX_SHORTCUTS_PER_EDGE * edges.count()
    shortcuts = edges.withColumn("hops", lit(1))
    stride = 1
    depth = 0
    while True:
        start_depth = depth
        steps = []
        frontier = levels[-1].where(hops == depth)
        for _ in range(_STEPS_PER_ITERATION):
            expanded = lookup_join(
                frontier.select(*keys, col("node").alias("src"), mask),
                shortcuts,
                ["src"],
                "inner",
            )
            visits = expanded.select(
                *keys, col("dst").alias("node"), (hops + depth).alias("hops"), mask
            )
            if depth < max_start_hops:
                visits = visits.unionByName(
                    sources.where(hops.between(depth + 1, depth + stride))
                )
            steps.append(
                visits.groupBy(*keys, "node", "hops").agg(bit_or(mask).alias("mask"))
            )
            depth += stride
            # At stride 1 the whole step is the frontier. Skipping the filter lets Spark compute it once for both uses.
            frontier = steps[-1] if stride == 1 else steps[-1].where(hops == depth)
        new_visits = (
            union_all(levels + steps)
            .withColumn("mask", first_visit_mask)
            .where((hops > start_depth) & (mask != 0))
        )
        stat_exprs = {
            "frontier": count_if(hops == depth),
            "paths": F.sum(bit_count(mask)),
        }
        new_visits, stats = materialize_measured(new_visits, **stat_exprs)
        levels.append(new_visits)
        path_count += stats["paths"] or 0
        if not stats["frontier"] and depth >= max_start_hops:
            return union_all(levels)
        if from_all and path_count <= max_shortcuts:
            source_bits = sources.select(
                *keys, col("node").alias("src"), mask.alias("own_bit")
            )
            paths = lookup_join(
                union_all(levels[1:]), source_bits, keys, "inner"
            ).where(mask.bitwiseAND(col("own_bit")) != 0)
            shortcuts = paths.select("src", col("node").alias("dst"), hops)
            stride = depth
        elif (
            depth >= _DEEP_SEARCH_MIN_HOPS
            and (doubled := _double_shortcuts(shortcuts, stride, max_shortcuts))
            is not None
        ):
            shortcuts, stride = doubled, 2 * stride
