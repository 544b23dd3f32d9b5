"""Resolution of environment-specific and global settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from trustgauge.operators.groups import max_row_per_key, union_all
from trustgauge.operators.joins import cross_join_defaults, lookup_join


def resolve_scoped(
    changelog: DataFrame,
    environments: DataFrame,
    key: str,
    order_by: Sequence[str],
    is_global: Column,
    own_first: bool = True,
) -> DataFrame:
    """Return the effective `changelog` row per environment and `key`: (env, key, *order_by, is_own).

    Rows matching `is_global` apply to every environment. The maximum row by `order_by` is selected, but with
    `own_first` any environment-specific row takes precedence over global rows. The changelog is deduplicated
    to one row per scope and key before the global rows are replicated to each environment.
    """
    latest = max_row_per_key(changelog, ["env", key], order_by)
    env_specific = lookup_join(
        latest.where(~is_global), environments, ["env"], "left_semi"
    )
    inherited = cross_join_defaults(environments, latest.where(is_global).drop("env"))
    candidates = union_all(
        [
            env_specific.withColumn("is_own", lit(True)),
            inherited.withColumn("is_own", lit(False)),
        ]
    )
    return max_row_per_key(
        candidates,
        ["env", key],
        ["is_own", *order_by] if own_first else [*order_by, "is_own"],
    )
