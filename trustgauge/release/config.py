"""Layered configuration. Precedence is environment-specific, then the '*' fallback, then the built-in default."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from trustgauge.functions.times import timestamp_or_now
from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.operators.scopes import resolve_scoped
from trustgauge.sinks.table import Table
from trustgauge.sources.tables import create_single_row_df

ALL_ENVIRONMENTS = "*"
MODE_KEY = "enforcement_mode"
DEFAULT_MODE = "warn"


def is_fallback() -> Column:
    """Return whether a config row applies to all environments."""
    return col("env") == ALL_ENVIRONMENTS


def default_settings(spark: SparkSession, as_of: datetime | None = None) -> DataFrame:
    """Return the default rows that every config table should contain."""
    return create_single_row_df(spark).select(
        lit(ALL_ENVIRONMENTS).alias("env"),
        lit(MODE_KEY).alias("config_key"),
        lit("string").alias("value_type"),
        lit(DEFAULT_MODE).alias("value_string"),
        lit(f"Default enforcement mode ({ALL_ENVIRONMENTS}): {DEFAULT_MODE}").alias(
            "description"
        ),
        timestamp_or_now(as_of).alias("updated_at"),
    )


def seed_defaults(config: Table, as_of: datetime | None = None) -> None:
    """Insert default settings for missing (env, config_key) pairs. Existing rows are never modified."""
    existing_config = config.read()
    existing_keys = (
        existing_config.where(is_fallback()).select("env", "config_key").distinct()
    )
    missing_defaults = default_settings(config.spark, as_of).join(
        existing_keys, ["env", "config_key"], "left_anti"
    )
    if not missing_defaults.isEmpty():
        config.append(union_all([existing_config.limit(0), missing_defaults]))


def resolve_config(config: DataFrame, environments: DataFrame) -> DataFrame:
    """Resolve every string setting for each environment, returning its value and source layer.

    Row precedence is applied before checking for empty values, so an empty environment-specific value
    resolves to the built-in default rather than the '*' value.
    """
    string_settings = union_all(
        [
            config.where(col("value_type") == "string"),
            default_settings(config.sparkSession),
        ]
    )
    keys = string_settings.select("config_key").distinct()
    # Placeholders give every environment a row per key. They have no timestamp, so any real row takes precedence.
    placeholders = keys.withColumn("env", lit(ALL_ENVIRONMENTS))
    config_history = union_all(
        [lookup_join(config, keys, ["config_key"], "left_semi"), placeholders]
    )
    resolved = resolve_scoped(
        config_history,
        environments,
        "config_key",
        ["updated_at", "value_string"],
        is_fallback(),
    )

    value = col("value_string")
    layer = when(col("is_own"), "env").otherwise("fallback")
    return resolved.select(
        "env",
        "config_key",
        when(value != "", value)
        .when(col("config_key") == MODE_KEY, DEFAULT_MODE)
        .alias("resolved_value"),
        when(value != "", layer).otherwise("default").alias("resolved_from"),
    )
