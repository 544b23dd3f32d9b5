"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql.functions import count_distinct, desc

from tests.support import (
    ago,
    assert_same_rows,
    edit_distance,
    get_final_plan,
    make_df,
    collect_as_dict,
    records,
)
from trustgauge import runtime
from trustgauge.alerts.queries import alerts_with_owner
from trustgauge.operators import graph, reach, timeline
from trustgauge.operators.edit_distance import (
    generate_candidate_pairs,
    find_similar_texts,
)
from trustgauge.operators.groups import with_row_number, rank_by_score, top_n_per_key
from trustgauge.operators.joins import cross_join_defaults, lookup_join
from trustgauge.runtime import session_settings

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_lookup_join_splits_skewed_key_when_joining_an_aggregate(spark):
    df = spark.range(0, 90_000, 1, 16).selectExpr(
        "id", "IF(id < 30000, NULL, id) AS key"
    )
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined = lookup_join(df, df.groupBy("key").count(), ["key"]).selectExpr(
            "sum(count)", "sum(id)"
        )
        assert "skew=true" in get_final_plan(joined)
        assert joined.first()[0] == 30_000**2 + 60_000


def test_cross_join_defaults_returns_all_pairs(spark):
    pairs = cross_join_defaults(
        spark.range(50).toDF("owner"), spark.range(3).toDF("default")
    )
    assert sorted(map(tuple, pairs.collect())) == [
        (owner, default) for owner in range(50) for default in range(3)
    ]


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id", "id < 900 AS key")
    top_df = top_n_per_key(df, ["key"], [desc("id")], 2, "place")
    assert collect_as_dict(top_df, "id", "place") == {899: 1, 898: 2, 999: 1, 998: 2}
    assert "Partial" in get_final_plan(top_df).rpartition("WindowGroupLimit")[2]


def test_row_numbers_are_consecutive_across_partitions_of_skewed_key(spark):
    df = spark.range(5000).selectExpr(
        "id", "IF(pmod(hash(id), 2) = 0, NULL, pmod(id, 7)) AS key"
    )
    key_counts = Counter()
    for row in sorted(
        records(with_row_number(df, ["key"], [desc("id")], "place")),
        key=lambda row: -row["id"],
    ):
        key_counts[row["key"]] += 1
        assert row["place"] == key_counts[row["key"]]
    assert key_counts.total() == 5000


def test_equal_scores_share_a_rank(spark):
    ranked = rank_by_score(
        make_df(spark, [{"score": score} for score in (5, 9, 5, 1)], "score INT"),
        "score",
        "place",
    )
    assert collect_as_dict(ranked, "score", "place") == {9: 1, 5: 2, 1: 4}


@pytest.mark.parametrize(
    "slot_width", [timedelta(seconds=1), timedelta(minutes=10), None]
)
def test_timeline_measures_match_window_functions(spark, slot_width):
    rng = random.Random(1)
    events = [
        {
            "key": key,
            "at": ago(seconds=second),
            "value": rng.choice([None, None, rng.randrange(9)]),
        }
        for key, count in (("hot", 1500), (None, 40), ("lone", 1))
        for second in rng.sample(range(40_000), count)
    ]
    events_df = make_df(spark, events, "key STRING, at TIMESTAMP, value BIGINT")
    measures = {
        "latest": timeline.latest_value("value"),
        "previous": timeline.previous_value("value"),
        "coming": timeline.next_value("value"),
        "total": timeline.running_total("value"),
    }
    over_clause = "OVER (PARTITION BY key ORDER BY at ROWS BETWEEN"
    expected_df = events_df.selectExpr(
        "*",
        f"last(value, true) {over_clause} UNBOUNDED PRECEDING AND CURRENT ROW) AS latest",
        f"last(value, true) {over_clause} UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous",
        f"first(value, true) {over_clause} 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS coming",
        f"sum(value) {over_clause} UNBOUNDED PRECEDING AND CURRENT ROW) AS total",
    )
    assert_same_rows(
        timeline.with_timeline_measures(
            events_df, ["key"], "at", measures, slot_width=slot_width
        ),
        expected_df,
    )


@pytest.mark.parametrize(
    "minutes_apart", [7, 700], ids=["within a slot", "across many slots"]
)
def test_as_of_join_matches_brute_force(spark, minutes_apart):
    rng = random.Random(2)

    def generate_events(count, keys):
        timestamps = [
            ago(minutes=minutes_apart * rng.randrange(60)) for _ in range(count)
        ]
        return [{"key": rng.choice(keys), "at": at} for at in timestamps]

    lookups = generate_events(400, "aaabcd")
    history = [
        {**event, "value": rng.randrange(100)}
        for event in generate_events(60, "aaaaabc*")
    ]

    def get_value_as_of(key, at):
        matches = [
            (event["at"], event["value"])
            for event in history
            if event["key"] == key and event["at"] <= at
        ]
        return (
            max(matches)[1]
            if matches
            else get_value_as_of("*", at) if key != "*" else None
        )

    history_df = make_df(spark, history, "key STRING, at TIMESTAMP, value INT")
    lookups_df = make_df(spark, lookups, "key STRING, at TIMESTAMP")
    joined = timeline.as_of_join_with_fallback(
        lookups_df, history_df.replace("*", None), "key", "at"
    )
    assert_same_rows(
        joined, [{**row, "value": get_value_as_of(**row)} for row in lookups]
    )


def test_skipping_bucketing_for_short_timelines_preserves_values(spark):
    rng = random.Random(4)
    owners = ["hot"] * 60 + [None, *map(str, range(80))]
    timestamps = [None, *[ago(hours=9 * step) for step in range(12)]]

    def generate_events(count):
        choices = {"owner": owners, "part": ["a", None], "at": timestamps}
        return [
            {name: rng.choice(options) for name, options in choices.items()}
            for _ in range(count)
        ]

    values = [None, 1, 2, 3]
    history = [
        event | {"x": rng.choice(values), "y": rng.choice(values)}
        for event in generate_events(3000)
    ]
    history_df = make_df(
        spark,
        history + history[:500],
        "owner STRING, part STRING, at TIMESTAMP, x INT, y INT",
    )
    lookups_df = make_df(
        spark, generate_events(900), "owner STRING, part STRING, at TIMESTAMP"
    ).distinct()
    result_df = timeline.get_values_as_of(
        lookups_df, history_df, ["owner", "part"], "at", together=["owner"]
    )
    assert_same_rows(
        result_df.drop(timeline.SLOT),
        timeline.get_values_as_of(lookups_df, history_df, ["owner", "part"], "at"),
    )
    slot_counts = collect_as_dict(
        result_df.groupBy("owner").agg(count_distinct(timeline.SLOT).alias("slots")),
        "owner",
        "slots",
    )
    assert slot_counts.pop("hot") > 3 and max(slot_counts.values()) == 1


def test_as_of_join_reads_history_once(spark, small_tables):
    assert (
        get_final_plan(alerts_with_owner(spark, small_tables)).count("from_json") == 1
    )


def reference_distances(edges, start):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier, hops = {
            target for node in frontier for target in adjacency[node]
        } - distances.keys(), hops + 1
    return distances


def generate_random_edges(num_nodes, num_samples):
    rng = random.Random(3)
    return sorted({tuple(rng.sample(range(num_nodes), 2)) for _ in range(num_samples)})


def make_star_edges(hub, upstream, downstream):
    return [(node, hub) for node in upstream] + [(hub, node) for node in downstream]


THREE_HUB_EDGES = [
    *make_star_edges(200, range(0, 35), [*range(60, 80), 201]),
    *make_star_edges(201, range(25, 55), range(75, 100)),
    *make_star_edges(202, [*range(50, 60), 99], [*range(80, 125), 3]),
]

GRAPHS = {
    "sparse": generate_random_edges(120, 110),
    "dense": generate_random_edges(90, 200),
    "long cycle": [(node, (node + 1) % 70) for node in range(70)],
    "hub": [(node, 0) for node in range(1, 20)] + [(0, node) for node in range(20, 60)],
    "hub with bypasses and cycles": sorted(
        {
            *generate_random_edges(120, 130),
            *((node, 0) for node in range(1, 40)),
            *((0, node) for node in range(30, 60)),
        }
    ),
    "three hubs in a cycle": sorted(
        {*generate_random_edges(120, 60), *THREE_HUB_EDGES}
    ),
}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


def make_edges_df(spark, edges):
    return make_df(
        spark,
        [{"src": source, "dst": target} for source, target in edges],
        "src INT, dst INT",
    )


def test_connected_components(spark, edges):
    edges = [*edges, (999, 999)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    labels = collect_as_dict(
        graph.connected_components(make_edges_df(spark, edges)), "node", "component"
    )
    assert labels.keys() == {node for node, _ in undirected_edges}
    for node, label in labels.items():
        assert {
            other for other in labels if labels[other] == label
        } == reference_distances(undirected_edges, node).keys()


def test_star_graph_converges_to_one_component_in_one_iteration(spark):
    with patch.object(graph, "materialize", wraps=graph.materialize) as materialize_spy:
        labels = graph.connected_components(
            make_edges_df(spark, make_star_edges(-1, range(500), range(500, 1000)))
        )
    assert (
        labels.groupBy("component").count().first()["count"] == 1001
        and materialize_spy.call_count == 1
    )


@pytest.fixture
def stored(monkeypatch):
    """Record the locations of the intermediate tables written during a test."""
    locations = []
    original_scratch_location = runtime.scratch_location

    def record_location(spark, purpose):
        locations.append(original_scratch_location(spark, purpose))
        return locations[-1]

    monkeypatch.setattr(runtime, "scratch_location", record_location)
    return locations


@pytest.mark.parametrize("hub_from_pairs", [6, reach.HUB_MIN_PAIRS])
def test_reach_by_distance(spark, edges, hub_from_pairs):
    marked_nodes = range(0, 120, 3)
    flags_by_level = defaultdict(list)
    for source in {source for source, _ in edges}:
        for target, hops in reference_distances(edges, source).items():
            flags_by_level[source, hops].append(target in marked_nodes)
    marked_df = make_df(spark, [{"dst": node} for node in marked_nodes], "dst INT")
    reach_df = reach.reach_by_distance(
        make_edges_df(spark, edges), marked_df, hub_from_pairs
    )
    assert_same_rows(
        reach_df.collect(),
        [
            (*key, len(flags), sum(flags))
            for key, flags in flags_by_level.items()
            if key[1]
        ],
    )


def test_reach_writes_each_level_of_long_chain_once(spark, stored):
    reach_df = reach.reach_by_distance(
        make_edges_df(spark, [(n, n + 1) for n in range(400)]),
        spark.range(0).toDF("dst"),
    )
    assert tuple(
        reach_df.selectExpr("count(*)", "sum(nodes)", "max(hops)").first()
    ) == (80_200, 80_200, 400)
    level_dfs = [df for df in map(spark.read.parquet, stored) if "mask" in df.columns]
    assert len(level_dfs) <= 12 and sum(df.count() for df in level_dfs) == 80_200


def test_reach_intermediate_rows_are_linear_in_edge_count_with_many_hubs(spark, stored):
    hubs = range(0, 200_000, 1000)
    edges = [
        edge
        for hub in hubs
        for edge in make_star_edges(
            hub, range(hub - 100, hub), range(hub + 1, hub + 101)
        )
    ]
    reach_df = reach.reach_by_distance(
        make_edges_df(spark, edges), spark.range(0).toDF("dst")
    )
    assert reach_df.selectExpr("sum(nodes)").first()[0] == 2_040_000
    assert spark.read.schema("hops INT").parquet(*stored).count() < 4 * len(edges)


def test_reach_counts_pairs_across_hub_without_enumerating_them(spark):
    nodes_per_side = 50_000
    edges_df = spark.range(1, 2 * nodes_per_side + 1).selectExpr(
        f"IF(id > {nodes_per_side}, 0, id) AS src",
        f"IF(id > {nodes_per_side}, id, 0) AS dst",
    )
    reach_df = reach.reach_by_distance(edges_df, spark.range(0).toDF("dst"))
    assert (
        reach_df.selectExpr("sum(nodes)").first()[0]
        == nodes_per_side * nodes_per_side + 2 * nodes_per_side
    )


def test_find_hubs_returns_only_high_degree_intermediate_nodes(spark):
    hubs = reach.find_hubs(
        make_edges_df(spark, THREE_HUB_EDGES + make_star_edges(300, [], range(99))),
        min_pairs=64,
    )
    assert sorted(hubs.collect()) == [(200,), (201,), (202,)]


def test_reach_counts_pairs_across_chained_hubs_without_enumerating_them(spark):
    leaves_per_hub = 30_000
    edges = [
        *make_star_edges(-1, range(leaves_per_hub), [-2]),
        *make_star_edges(-2, range(leaves_per_hub, 2 * leaves_per_hub), [-3]),
    ]
    edges_df = make_edges_df(
        spark,
        edges + make_star_edges(-3, [], range(2 * leaves_per_hub, 3 * leaves_per_hub)),
    )
    reach_df = reach.reach_by_distance(edges_df, spark.range(0).toDF("dst"))
    assert collect_as_dict(reach_df.where("src = 0"), "hops", "nodes") == {
        1: 1,
        2: 1,
        3: 1,
        4: leaves_per_hub,
    }


def test_nearest_sources(spark, edges):
    sources = [3, 5, 5, 30, 50, 999]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in reference_distances(edges, source).items():
            candidates_by_node[node].append((hops, source))
    result_df = graph.find_nearest_sources(
        make_edges_df(spark, edges),
        make_df(spark, [{"node": n} for n in sources], "node INT"),
    )
    assert collect_as_dict(result_df, "node", "hops", "source") == {
        node: min(candidates) for node, candidates in candidates_by_node.items()
    }


def test_nearest_sources_traverses_long_chain_in_few_iterations(spark):
    chain_df = make_edges_df(
        spark, [(node, node + 1) for node in range(600)] + [(300, 150), (100, 110)]
    )
    with patch.object(
        graph, "materialize_measured", wraps=graph.materialize_measured
    ) as materialize_spy:
        result_df = graph.find_nearest_sources(
            chain_df, make_df(spark, [{"node": 0}], "node INT")
        )
    assert collect_as_dict(result_df, "node", "hops") == {
        node: node if node < 110 else node - 9 for node in range(601)
    }
    assert materialize_spy.call_count <= 12


def test_find_similar_texts_returns_all_pairs_for_any_length(spark):
    rng = random.Random(4)

    def mutate(text):
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
            text = (
                text[:pos]
                + rng.choice(["", "a", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    left_texts = {
        "".join(rng.choices("abé", k=size))
        for size in (1, 2, 3, 4, 9, 30, 94, 95, 96, 97, 98, 99, 140) * 2
    }
    left_texts.add("a" * 90)
    right_texts = {mutate(text) for text in sorted(left_texts) * 8}
    candidates = [
        (a, b) for a in left_texts for b in right_texts if abs(len(a) - len(b)) <= 2
    ]
    pairs = [
        {"wanted": a, "offered": b, "distance": edit_distance(a, b)}
        for a, b in candidates
    ]
    result_df = find_similar_texts(
        *(
            make_df(spark, [{"text": t} for t in side], "text STRING")
            for side in (left_texts, right_texts)
        )
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair["distance"] <= 2])


def texts(spark, values):
    return make_df(spark, [{"text": text} for text in sorted(values)], "text STRING")


def test_splitting_skewed_blocking_keys_preserves_all_pairs(spark):
    rng = random.Random(5)

    def generate_suffixes():
        return {
            "/x/".join("".join(rng.choices("a😀c", k=rng.randrange(5))) for _ in "ab")
            for _ in range(350)
        }

    left_suffixes = generate_suffixes()
    right_suffixes = generate_suffixes()
    prefix = "warehouse/zone/"
    result_df = find_similar_texts(
        *(
            texts(spark, {prefix + text for text in side})
            for side in (left_suffixes, right_suffixes)
        )
    )
    candidates = (
        (prefix + a, prefix + b, edit_distance(a, b))
        for a in left_suffixes
        for b in right_suffixes
        if abs(len(a) - len(b)) <= 2
    )
    assert_same_rows(result_df.collect(), [pair for pair in candidates if pair[2] <= 2])


def test_long_names_with_common_prefix_generate_few_candidate_pairs(spark):
    rng = random.Random(6)
    sides = [
        {
            "dir/" * 22 + "".join(rng.choices("abcdefghijklmnop", k=12))
            for _ in range(4000)
        }
        for _ in range(2)
    ]
    assert (
        generate_candidate_pairs(*(texts(spark, side) for side in sides)).count() < 4000
    )
