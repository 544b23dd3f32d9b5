"""Dataset score reports for dashboards, owners and auditors. Each takes the quality_360 DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from trustgauge.functions.json_text import to_json_record
from trustgauge.functions.scores import score_band
from trustgauge.functions.text import normalize_name, null_if_empty
from trustgauge.operators.groups import top_n_per_key
from trustgauge.operators.joins import lookup_join
from trustgauge.plans.marts import DATASET_KEY
from trustgauge.plans.metrics import BUILT_IN_METRICS, BUILT_IN_WEIGHT, built_in_score

QUEUE_LENGTH = 20
SAMPLE_PER_STRATUM = 10
OWNER_ROLES = ("business", "technical")

# Grouping sets of the domain and criticality cube, indexed by grouping ID.
_GRAINS = ["domain_criticality", "domain", "criticality", "total"]


def _get_distinct_dataset_scores(profiles: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the score and band, with one row per dataset and distinct combination of `extra_columns`."""
    scores = profiles.select(
        *DATASET_KEY, built_in_score().alias("dataset_score"), *extra_columns
    ).distinct()
    return scores.withColumn("dataset_status", score_band("dataset_score"))


def rollup(profiles: DataFrame) -> DataFrame:
    """Aggregate scores by domain and criticality, with subtotals and a grand total.

    The `grain` column distinguishes subtotal rows from groups with a null key.
    """
    band = col("dataset_status")
    cube = (
        _get_distinct_dataset_scores(profiles, "criticality", "monitored_dataset_flag")
        .cube("domain_name", "criticality")
        .agg(
            get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
            count("*").alias("dataset_count"),
            avg("dataset_score").alias("mean_score"),
            count_if(band == "Green").alias("green_count"),
            count_if(band == "Yellow").alias("yellow_count"),
            count_if(band == "Red").alias("red_count"),
            count_if(col("monitored_dataset_flag") == 0).alias("unmonitored_count"),
        )
    )
    return cube.select("grain", *cube.drop("grain").columns)


def owner_scorecard(profiles: DataFrame) -> DataFrame:
    """Aggregate dataset scores per business and technical owner. `person` is null for unowned datasets."""
    owners = [
        struct(
            lit(role).alias("owner_role"),
            null_if_empty(normalize_name(f"{role}_owner")).alias("person"),
        )
        for role in OWNER_ROLES
    ]
    return (
        _get_distinct_dataset_scores(
            profiles.select("*", inline(array(*owners))), "owner_role", "person"
        )
        .groupBy("owner_role", "person")
        .agg(
            count("*").alias("dataset_count"),
            avg("dataset_score").alias("mean_score"),
            F.min("dataset_score").alias("lowest_score"),
            count_if(col("dataset_status") == "Red").alias("red_count"),
        )
    )


def remediation_queue(
    profiles: DataFrame, max_per_domain: int = QUEUE_LENGTH
) -> DataFrame:
    """Rank each domain's worst non-Green datasets, with their weakest metric and the points gained by fixing it."""
    metric_gains = [
        struct(
            metric.score().alias("metric_score"),
            lit(metric.metric_id).alias("weakest_metric"),
            ((100 - metric.score()) * metric.weight / BUILT_IN_WEIGHT).alias(
                "points_to_gain"
            ),
        )
        for metric in BUILT_IN_METRICS
    ]
    datasets = _get_distinct_dataset_scores(
        profiles.withColumn("repair", least(*metric_gains)), "alert_count_7d", "repair"
    )
    candidates = datasets.where(col("dataset_status") != "Green")
    priority_order = [
        "dataset_score",
        desc("alert_count_7d"),
        "dataset_id",
        "dataset_name",
    ]
    return top_n_per_key(
        candidates, ["domain_name"], priority_order, max_per_domain, "queue_rank"
    ).select(
        "domain_name",
        "queue_rank",
        "dataset_id",
        "dataset_name",
        "dataset_score",
        "alert_count_7d",
        "repair.weakest_metric",
        "repair.points_to_gain",
    )


def audit_sample(
    profiles: DataFrame, seed: int = 0, per_stratum: int = SAMPLE_PER_STRATUM
) -> DataFrame:
    """Return a random sample stratified by domain and band, with weights that sum to the population size.

    Sampling uses a seeded hash of the dataset key, so it doesn't depend on row order or task retries.
    """
    if per_stratum < 1:
        raise ValueError("at least one dataset must be drawn per stratum")
    stratum_keys = ["domain_name", "dataset_status"]
    population = _get_distinct_dataset_scores(profiles)
    sample_order = [
        xxhash64(lit(seed).cast("long"), to_json_record(*DATASET_KEY)),
        "dataset_id",
        "dataset_name",
    ]
    sample = top_n_per_key(
        population, stratum_keys, sample_order, per_stratum, "place"
    ).drop("place")
    row_count = count("*")
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        row_count.alias("stratum_size"),
        (row_count / least(row_count, lit(per_stratum))).alias("sample_weight"),
    )
    return lookup_join(sample, stratum_sizes, stratum_keys)
