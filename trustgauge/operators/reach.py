"""Exact per-node reachability counts, without materializing a row for each pair of nodes.

Each row packs 64 searches into a bitmask, and only the aggregated counts are exploded per search.

A hub would still add all its descendants to the search of each of its ancestors, so per-node searches stop at
hubs. Nodes that reach the same hubs at the same relative distances share a *route*, and the graph downstream of
the hubs is searched once per route. A target found by both searches is then subtracted from the route's counts and
counted at its shortest distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_xor,
    call_function,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from trustgauge.operators.graph import bit_parallel_bfs
from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import materialize, materialize_measured

# The hub threshold affects performance only, never the result.
HUB_MIN_PAIRS = 1024

_WORD_BITS = 64


def find_hubs(edges: DataFrame, min_pairs: int = HUB_MIN_PAIRS) -> DataFrame:
    """Return the nodes (column `src`) whose in-degree times out-degree is at least `min_pairs`."""
    endpoints = edges.unpivot([], ["src", "dst"], "end", "node")
    in_degree, out_degree = (
        count_if(col("end") == endpoint).cast("double") for endpoint in ("dst", "src")
    )
    pair_counts = endpoints.groupBy(col("node").alias("src")).agg(
        (in_degree * out_degree).alias("pairs")
    )
    return pair_counts.where(col("pairs") >= min_pairs).select("src")


def reach_by_distance(
    edges: DataFrame, marked: DataFrame, hub_min_pairs: int = HUB_MIN_PAIRS
) -> DataFrame:
    """Count the other nodes at each shortest-path distance from each node, returning (src, hops, nodes, marked).

    `edges` must be distinct and free of self-loops. `marked` holds the distinct nodes (column `dst`) that are
    also counted separately.
    """
    # Nodes with a common successor have similar reachable sets, so assign them adjacent bits.
    sources = edges.groupBy("src").agg(F.min(xxhash64("dst")).alias("near"))
    hubs = find_hubs(edges, hub_min_pairs)
    if hubs.isEmpty():
        sources = _assign_search_ids(sources, "near")
        visits = bit_parallel_bfs(
            _build_initial_frontier(sources), edges, from_all=True
        )
        counts = lookup_join(
            _count_reached_nodes(visits, marked, "hops"), sources, ["number"]
        )
    else:
        counts = _count_reach_via_hubs(sources, edges, materialize(hubs), marked)
    return _sum_counts(counts.where(col("hops") > 0), "src", "hops").where(
        col("nodes") > 0
    )


def _count_reach_via_hubs(
    sources: DataFrame, edges: DataFrame, hubs: DataFrame, marked: DataFrame
) -> DataFrame:
    """Return partial counts and corrections (src, hops, nodes, marked) that sum to the exact counts."""
    local_edges = materialize(lookup_join(edges, hubs, ["src"], "left_anti"))
    routes, entry_points = _build_hub_routes(local_edges, hubs)
    entry_points, stats = materialize_measured(
        _build_initial_frontier(entry_points), last=F.max("hops")
    )
    route_visits = bit_parallel_bfs(
        entry_points, edges, stats["last"]
    ).withColumnRenamed("hops", "from_hub")

    sources = _assign_search_ids(lookup_join(sources, routes, ["src"]), "route", "near")
    local_visits = bit_parallel_bfs(
        _build_initial_frontier(sources, "route"), local_edges, from_all=True
    )
    route_lookup = route_visits.withColumnsRenamed(
        {name: f"route_{name}" for name in ("word", "node", "mask")}
    )
    join_conditions = [
        col("node") == col("route_node"),
        _word_index(col("route")) == col("route_word"),
        bit_get("route_mask", (col("route") % _WORD_BITS).cast("int")) == 1,
    ]
    local_counts = _count_reached_nodes(
        local_visits.join(route_lookup, join_conditions, "left"),
        marked,
        "hops",
        "from_hub",
    )

    hops_via_hub = col("to_hub") + col("from_hub")
    route_counts = _count_reached_nodes(
        route_visits, marked, "from_hub"
    ).withColumnRenamed("number", "route")
    counts_via_hub = lookup_join(sources, route_counts, ["route"], "inner").withColumn(
        "hops", hops_via_hub
    )
    addition = struct(least("hops", hops_via_hub).alias("hops"), "nodes", "marked")
    retraction = struct(
        hops_via_hub.alias("hops"),
        *[(-col(name)).alias(name) for name in ("nodes", "marked")],
    )
    corrections = lookup_join(local_counts, sources, ["number"]).select(
        "src", inline(array(addition, retraction))
    )
    return union_all([counts_via_hub, corrections])


def _build_hub_routes(
    local_edges: DataFrame, hubs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return (src, route, to_hub) for each node that reaches a hub, and (number, src, hops) for each route's hubs.

    `to_hub` is the distance to the nearest hub, and `hops` is the additional distance to each hub. Routes are
    identified by a 128-bit hash of their entry points, so a node can reach any number of hubs.
    """
    hubs = _assign_search_ids(hubs, "src")
    upstream = _explode_mask(
        bit_parallel_bfs(
            _build_initial_frontier(hubs),
            local_edges.select("dst", "src").toDF("src", "dst"),
        )
    )
    min_distances = upstream.groupBy("node").agg(F.min("hops").alias("to_hub"))
    hub_paths = lookup_join(
        lookup_join(upstream, min_distances, ["node"]), hubs, ["number"]
    ).drop("number")
    hub_paths = hub_paths.withColumn("hops", col("hops") - col("to_hub"))

    signature = array(
        *[bit_xor(xxhash64(lit(seed), "src", "hops")) for seed in range(2)]
    )
    node_signatures = materialize(
        hub_paths.groupBy("node", "to_hub").agg(signature.alias("signature"))
    )
    representatives = _assign_search_ids(
        node_signatures.groupBy("signature").agg(F.min("node").alias("node")), "node"
    )
    routes = lookup_join(
        node_signatures, representatives.drop("node"), ["signature"]
    ).select("node", "number", "to_hub")
    return routes.toDF("src", "route", "to_hub"), lookup_join(
        hub_paths, representatives, ["node"], "inner"
    )


def _assign_search_ids(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a unique search ID (column `number`). Rows that sort together by `order_by` get nearby IDs."""
    sorted_df = df.sort(*order_by, xxhash64(*df.columns))
    return materialize(sorted_df.withColumn("number", monotonically_increasing_id()))


def _build_initial_frontier(searches: DataFrame, *keys: str) -> DataFrame:
    """Build each search's starting row at its `src`, with distance `hops`, or 0 if that column is absent."""
    search_id = col("number")
    mask = call_function(
        "shiftleft", lit(1).cast("long"), (search_id % _WORD_BITS).cast("int")
    )
    hops = col("hops") if "hops" in searches.columns else lit(0)
    word = _word_index(search_id).alias("word")
    return searches.select(
        *keys, word, col("src").alias("node"), hops.alias("hops"), mask.alias("mask")
    )


def _word_index(search_id: Column) -> Column:
    return shiftright(search_id, _WORD_BITS.bit_length() - 1)


def _explode_mask(df: DataFrame) -> DataFrame:
    """Explode `mask` into one row per set bit, with that bit's search ID in `number`."""
    exploded = df.withColumn("bit", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
    with_ids = exploded.withColumn("number", col("word") * _WORD_BITS + col("bit"))
    return with_ids.where(bit_get("mask", "bit") == 1).drop("word", "mask", "bit")


def _count_reached_nodes(
    visits: DataFrame, marked: DataFrame, *distance_cols: str
) -> DataFrame:
    """Count all reached `nodes` and the `marked` ones, grouped by search (column `number`) and `distance_cols`."""
    flagged = lookup_join(
        visits,
        marked.select(col("dst").alias("node"), lit(1).alias("marked")),
        ["node"],
    )
    mask_counts = flagged.groupBy("word", "mask", *distance_cols).agg(
        count("*").alias("nodes"), count("marked").alias("marked")
    )
    return _sum_counts(_explode_mask(mask_counts), "number", *distance_cols)


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("nodes").alias("nodes"), F.sum("marked").alias("marked")
    )
