"""Staging plans that parse raw payloads into typed columns. A payload that isn't a JSON object has no fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, raise_error, when

from trustgauge.functions.times import utc_date
from trustgauge.sources.payloads import (
    ALERT_LAYOUT,
    ASSET_LAYOUT,
    CATALOG_ATTRIBUTES,
    INVENTORY_LAYOUT,
    METRIC_LAYOUT,
    MONITOR_LAYOUT,
    PayloadLayout,
)


def _drop_null_payloads(raw: DataFrame) -> DataFrame:
    return raw.where(col("payload").isNotNull())


def stage_monitors(raw: DataFrame) -> DataFrame:
    """Return each monitor payload with its normalised dataset name."""
    return MONITOR_LAYOUT.extract(_drop_null_payloads(raw), "dataset_name").select(
        "ingested_at", "dataset_name", "payload"
    )


def stage_alerts(raw: DataFrame) -> DataFrame:
    """Return each alert payload with its UTC date, normalised dataset name and raw severity."""
    return ALERT_LAYOUT.extract(
        _drop_null_payloads(raw), "dataset_name", "severity"
    ).select(
        "ingested_at",
        utc_date("ingested_at").alias("alert_date"),
        "dataset_name",
        "severity",
        "payload",
    )


def _validate_flags(df: DataFrame, layout: PayloadLayout, *flags: str) -> DataFrame:
    """Make the query fail if a flag is present but can't be parsed as a boolean."""

    def validate_flag(flag: str) -> Column:
        raw_value = layout.fields[flag].text()
        return when(
            raw_value.isNotNull() & isnull(flag), raise_error(f"{flag} is not a flag")
        ).otherwise(col(flag))

    return df.withColumns({flag: validate_flag(flag) for flag in flags})


def stage_assets(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return each catalog payload with its dataset name and catalog attributes.

    Missing flags default to false. Invalid flags become null, or fail the query if `strict` is set.
    """
    fields = ("dataset_name", *CATALOG_ATTRIBUTES)
    extracted = ASSET_LAYOUT.extract(_drop_null_payloads(raw), *fields)
    if strict:
        extracted = _validate_flags(
            extracted, ASSET_LAYOUT, "endorsed", "lineage_present"
        )
    return extracted.select("ingested_at", *fields, "payload")


def stage_metric_definitions(raw: DataFrame) -> DataFrame:
    """Parse every stored metric definition, leaving formulas and thresholds as strings."""
    return METRIC_LAYOUT.extract(raw, *METRIC_LAYOUT.fields).select(
        "ingested_at", *METRIC_LAYOUT.fields
    )


def stage_critical_datasets(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse every stored inventory entry, including inactive and duplicate entries.

    Invalid flags become null, or fail the query if `strict` is set.
    """
    extracted = INVENTORY_LAYOUT.extract(raw, *INVENTORY_LAYOUT.fields)
    if strict:
        extracted = _validate_flags(
            extracted, INVENTORY_LAYOUT, "contains_pii", "is_active"
        )
    return extracted.select("ingested_at", *INVENTORY_LAYOUT.fields)
