"""The five built-in quality metrics."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, struct

from trustgauge.functions.columns import built_once

ALERT_WINDOW = timedelta(days=7)
TOLERATED_ALERTS = 3


@dataclass(frozen=True)
class Metric:
    """A dataset quality metric. `formula` is a SQL expression over the columns of quality_360."""

    metric_id: str
    metric_name: str | None
    formula: str | None
    weight: float | None = 20.0
    threshold_green: str | None = ">=90"
    threshold_yellow: str | None = ">=75"

    def score(self) -> Column:
        # The newline terminates any trailing SQL comment in the formula.
        return expr(f"CAST(({self.formula or 'NULL'}\n) AS DOUBLE)")

    @built_once
    def as_row(self) -> Column:
        """Return a struct of metric_id, metric_name, weight and metric_score."""
        return struct(
            lit(self.metric_id).alias("metric_id"),
            lit(self.metric_name).cast("string").alias("metric_name"),
            lit(self.weight).cast("double").alias("weight"),
            self.score().alias("metric_score"),
        )


MONITOR_COVERAGE = Metric(
    "OBS_MONITOR_COVERAGE",
    "monitor_coverage",
    "IF(monitor_count > 0, 100, 0)",
    threshold_green=">=95",
    threshold_yellow=">=80",
)
ALERT_HEALTH = Metric(
    "OBS_ALERT_HEALTH",
    "alert_health",
    f"IF(alert_count_7d > {TOLERATED_ALERTS}, 60, IF(alert_count_7d > 0, 85, 100))",
)
ENDORSEMENT = Metric("GOV_ENDORSEMENT", "endorsed", "IF(endorsed, 100, 40)")
OWNERSHIP = Metric(
    "GOV_OWNERSHIP",
    "owner_steward_completeness",
    "CASE int(owner IS NOT NULL) + int(steward IS NOT NULL) WHEN 2 THEN 100 WHEN 1 THEN 70 ELSE 30 END",
)
LINEAGE = Metric("GOV_LINEAGE", "lineage_coverage", "IF(lineage_present, 100, 50)")

BUILT_IN_METRICS = (MONITOR_COVERAGE, ALERT_HEALTH, ENDORSEMENT, OWNERSHIP, LINEAGE)
BUILT_IN_WEIGHT = sum(metric.weight for metric in BUILT_IN_METRICS)


@built_once
def built_in_score() -> Column:
    """Compute a dataset's weighted score directly from its row, for plans that don't need a row per metric."""
    return (
        sum(metric.score() * metric.weight for metric in BUILT_IN_METRICS)
        / BUILT_IN_WEIGHT
    )
