"""Tests for source mixing: target sizes, exponentially tilted sampling rates and rounding to copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import column, make_df, collect_as_dict, records
from trustgauge.llm.mixing import assign_cyclic_weights, plan_mix, plan_standard_mix


def make_weights_df(spark, weights_by_source):
    rows = [
        {"source": source, "weight": weight}
        for source, weight in weights_by_source.items()
    ]
    return make_df(spark, rows, "source STRING, weight DOUBLE")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(0, "a", source) for source in [None, "b", "é", "B", "", "b", "\uffff", "🙂"]],
    )
    actual = collect_as_dict(assign_cyclic_weights(docs, (3, 1, 2)), "source", "weight")
    assert actual == {"": 3, "B": 1, "b": 2, "é": 3, "\uffff": 1, "🙂": 2, None: 3}


def test_tilted_sampling_rates_meet_source_targets(spark):
    rng = random.Random(16)
    sources = (
        ["hot"] * 600
        + ["mid"] * 200
        + [None] * 150
        + ["scarce"] * 10
        + ["unwanted"] * 20
    )
    rows = [
        (doc_id, "word " * int(rng.lognormvariate(3.5, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (-1, None, "empty"), (None, "no id", "mid")])
    )
    mix = plan_mix(
        docs,
        make_weights_df(spark, {"hot": 2, "mid": 2, None: 1, "scarce": 3, "empty": 1}),
        budget=0.8,
    )
    rows_by_source = defaultdict(list)
    for row in records(mix.with_copies(docs).select("source", "doc_id", "mix.*")):
        rows_by_source[row["source"]].append(row)

    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    unit_size = (0.8 * sum(sizes.values()) - 2 * sizes["scarce"]) / 5
    targets = {
        "hot": 2 * unit_size,
        "mid": 2 * unit_size,
        None: unit_size,
        "scarce": 2 * sizes["scarce"],
        "unwanted": 0,
        "empty": 0,
    }
    for source, source_rows in rows_by_source.items():
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert sum(row["size"] * row["rate"] for row in source_rows) == pytest.approx(
            targets[source], rel=1e-3, abs=1
        )
        assert sum(row["size"] * row["copies"] for row in source_rows) == pytest.approx(
            targets[source], rel=5e-3
        )
        assert {row["copies"] for row in source_rows} <= {0, 1, 2}
    tilts = [
        math.log(row["rate"]) / row["size"]
        for row in rows_by_source["hot"]
        if row["size"]
    ]
    assert tilts == pytest.approx([tilts[0]] * len(tilts)) and tilts[0] < 0

    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns
    copy_counts = {
        row["doc_id"]: row["copies"]
        for source_rows in rows_by_source.values()
        for row in source_rows
        if row["copies"]
    }
    assert Counter(column(mixed_df, "doc_id")) == copy_counts


def test_mixing_is_deterministic_across_partition_counts(spark):
    rows = [
        (doc_id, "a b " * (1 + doc_id % 3), f"s{doc_id % 4}") for doc_id in range(200)
    ]
    docs = documents(spark, rows + rows[:10])
    first, second = (
        column(plan_standard_mix(docs.repartition(partitions)).apply(docs), "doc_id")
        for partitions in (1, 7)
    )
    assert first == second and len(first) == pytest.approx(1.5 * 210, rel=0.05)


def test_handles_budget_exceeding_available_data_and_empty_input(spark):
    docs = documents(spark, [(1, "a b", "s"), (2, "c", "s")])
    mix = plan_mix(docs, make_weights_df(spark, {"s": 1}), budget=9, max_repeats=3)
    assert column(mix.apply(docs), "doc_id") == [1, 1, 1, 2, 2, 2]
    assert (
        plan_standard_mix(documents(spark, [])).apply(documents(spark, [])).count() == 0
    )
