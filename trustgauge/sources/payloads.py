"""Field mappings and type conversions for the schemaless JSON payloads.

The source services have renamed keys over time, so a field can list several keys in order of precedence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from trustgauge.functions.columns import built_once, pushdown_barrier
from trustgauge.functions.json_text import parse_object_fields
from trustgauge.functions.text import (
    normalize_name,
    parse_decimal,
    parse_flag,
    parse_flag_or_false,
)
from trustgauge.functions.times import parse_utc_second
from trustgauge.operators.groups import union_all
from trustgauge.sources.tables import Feeds


@built_once
def _parse_payload(*keys: str) -> Column:
    return pushdown_barrier(parse_object_fields("payload", keys))


def with_parsed_record(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Parse `payload` into `record`, a struct of `keys` as strings. It is null unless the payload is a JSON object."""
    return df.withColumn("record", _parse_payload(*keys))


class Field:
    """A payload field: the first non-null string among the top-level `keys`, optionally transformed by `convert`."""

    def __init__(self, *keys: str, convert: Callable[[Column], Column] | None = None):
        self.keys = keys
        self.convert = convert

    def text(self) -> Column:
        """Return the field's raw string value. Requires the parsed `record` column."""
        return coalesce(*[col("record")[key] for key in self.keys])

    @built_once
    def value(self) -> Column:
        return self.convert(self.text()) if self.convert else self.text()


class PayloadLayout:
    """The field definitions for one payload type."""

    def __init__(self, **fields: Field):
        self.fields: Mapping[str, Field] = fields

    def keys_of(self, *names: str) -> list[str]:
        return [key for name in names for key in self.fields[name].keys]

    def extract(self, df: DataFrame, *names: str) -> DataFrame:
        """Add the named fields and their source `record` struct as columns, parsing the payload only once."""
        return with_parsed_record(df, self.keys_of(*names)).withColumns(
            {name: self.fields[name].value() for name in names}
        )


_DATASET_NAME_FIELD = Field(
    "dataset_name", "dataset", "table_name", "table", convert=normalize_name
)

MONITOR_LAYOUT = PayloadLayout(
    dataset_name=_DATASET_NAME_FIELD,
    monitor_id=Field("id"),
    active=Field("active", convert=parse_flag),
    kind=Field("kind", convert=normalize_name),
    every_minutes=Field("every_minutes", convert=parse_decimal),
)

ALERT_LAYOUT = PayloadLayout(
    dataset_name=_DATASET_NAME_FIELD,
    severity=Field("severity", "priority"),
    alert_id=Field("id"),
    monitor_id=Field("monitor_id"),
    raised_at=Field("raised_at", convert=parse_utc_second),
    state=Field("state"),
    message=Field("message"),
    deviation=Field("deviation", convert=parse_decimal),
)

ASSET_LAYOUT = PayloadLayout(
    dataset_name=Field(
        "name", "title", "dataset_name", "table_name", convert=normalize_name
    ),
    endorsed=Field("endorsed", "endorsed_flag", convert=parse_flag_or_false),
    owner=Field("owner", "owner_name"),
    steward=Field("steward", "steward_name"),
    lineage_present=Field(
        "lineage_present", "has_lineage", convert=parse_flag_or_false
    ),
    description=Field("description"),
    upstream=Field("upstream"),
)

INVENTORY_LAYOUT = PayloadLayout(
    dataset_id=Field("dataset_id"),
    dataset_name=Field("dataset_name", convert=normalize_name),
    domain_name=Field("domain_name"),
    business_owner=Field("business_owner"),
    technical_owner=Field("technical_owner"),
    criticality=Field("criticality"),
    sla_freshness=Field("sla_freshness"),
    contains_pii=Field("contains_pii", convert=parse_flag),
    is_active=Field("is_active", convert=parse_flag),
    notes=Field("notes"),
)

METRIC_LAYOUT = PayloadLayout(
    metric_id=Field("metric_id"),
    metric_name=Field("metric_name"),
    section=Field("section"),
    weight=Field("weight", convert=parse_decimal),
    formula=Field("formula"),
    threshold_green=Field("threshold_green"),
    threshold_yellow=Field("threshold_yellow"),
    threshold_red=Field("threshold_red"),
    owner_team=Field("owner_team"),
    description=Field("description"),
)

FEED_LAYOUTS = {
    "monitors": MONITOR_LAYOUT,
    "alerts": ALERT_LAYOUT,
    "assets": ASSET_LAYOUT,
}

# A dataset's catalog attributes, in tie-break order for records with the same timestamp.
CATALOG_ATTRIBUTES = ("endorsed", "owner", "steward", "lineage_present")


def filter_with_name_and_timestamp(df: DataFrame) -> DataFrame:
    """Keep rows where both `dataset_name` and `ingested_at` are non-null."""
    return df.where(col("dataset_name").isNotNull() & col("ingested_at").isNotNull())


def union_named_feed_rows(feeds: Feeds) -> DataFrame:
    """Union all three feeds as (feed, ingested_at, dataset_name), dropping rows without a dataset name."""
    combined_df = union_all(
        FEED_LAYOUTS[feed]
        .extract(df, "dataset_name")
        .select(lit(feed).alias("feed"), "ingested_at", "dataset_name")
        for feed, df in feeds.items()
    )
    return combined_df.where(col("dataset_name").isNotNull())
