"""Publish the scorecard as persistent SQL views.

Persistent views must be defined in SQL, so this module duplicates the DataFrame logic in `staging` and `marts`.
Both implementations share the same payload layouts, formulas and thresholds, and are tested for parity.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from trustgauge.functions import json_text, text
from trustgauge.functions.scores import GREEN_THRESHOLD, YELLOW_THRESHOLD
from trustgauge.functions.sql_text import quote_name, quote_text
from trustgauge.functions.times import MICROSECOND, to_utc
from trustgauge.plans.marts import INVENTORY_COLUMNS
from trustgauge.plans.metrics import ALERT_WINDOW, BUILT_IN_METRICS
from trustgauge.sinks.warehouse import SCORECARD_TABLES, TABLE_LAYERS, Warehouse
from trustgauge.sources.payloads import (
    ALERT_LAYOUT,
    ASSET_LAYOUT,
    CATALOG_ATTRIBUTES,
    INVENTORY_LAYOUT,
    METRIC_LAYOUT,
    MONITOR_LAYOUT,
    Field,
    PayloadLayout,
)

VIEW_LAYERS = {
    "stage_monitors": "staging",
    "stage_alerts": "staging",
    "stage_assets": "staging",
    "stage_metric_definitions": "staging",
    "stage_critical_datasets": "staging",
    "quality_360": "mart",
    "metric_scores": "mart",
    "dataset_scores": "mart",
    "domain_scores": "mart",
}


def _flag_sql(value_sql: str) -> str:
    map_entries = ", ".join(
        f"'{token}', {flag}" for token, flag in text.BOOLEAN_MAPPING.items()
    )
    return f"try_element_at(map({map_entries}), lower(btrim({value_sql}, {quote_text(text.ASCII_WHITE_SPACE)})))"


def _field_sql(field: Field) -> str:
    """Return the SQL equivalent of `Field.value`."""
    value_sql = (
        f"coalesce({', '.join(quote_name('record', key) for key in field.keys)})"
    )
    is_decimal = f"{value_sql} RLIKE {quote_text(text.PADDED_DECIMAL_PATTERN)}"
    return {
        None: value_sql,
        text.normalize_name: f"lower(trim({value_sql}))",
        text.parse_flag: _flag_sql(value_sql),
        text.parse_flag_or_false: _flag_sql(f"nvl({value_sql}, 'false')"),
        text.parse_decimal: f"IF({is_decimal}, try_cast({value_sql} AS DOUBLE), NULL)",
    }[field.convert]


def _record_sql(keys: Sequence[str]) -> str:
    """Return the SQL equivalent of `parse_object_fields` on the payload, as a single-element struct array."""
    sentinel, keys = json_text.SENTINEL, [*dict.fromkeys(keys), json_text.SENTINEL]
    options = ", ".join(
        f"'{option}', '{value}'" for option, value in json_text.STRICT_OPTIONS.items()
    )
    parsed_sql = f"""transform(
        array(from_json(concat('{json_text.BEFORE_TEXT}', payload, '{json_text.AFTER_TEXT}'),
                        '{sentinel} ARRAY<{json_text.build_struct_ddl(keys)}>, damaged STRING', map({options}))),
        parsed -> IF(parsed.damaged IS NULL AND size(parsed.{sentinel}) = 2 AND get(parsed.{sentinel}, 1).{sentinel} = '1',
                     parsed.{sentinel}[0], NULL))"""
    quoted_payload_sql = f"regexp_replace(payload, {', '.join(map(quote_text, json_text.QUOTE_FLOATS_SUBSTITUTION))})"
    reparsed_fields_sql = ", ".join(
        f"'{key}', regexp_replace(get_json_object(quoted, '$.{key}'), {quote_text(json_text.SENTINEL_QUOTES_PATTERN)}, '')"
        for key in keys
    )
    return f"""transform({parsed_sql}, found -> IF(
        string(found) RLIKE {quote_text(json_text.PARSED_DOUBLE_PATTERN)}
            AND payload RLIKE {quote_text(json_text.REFORMATTED_NUMBER_PATTERN)},
        transform(array({quoted_payload_sql}), quoted -> named_struct({reparsed_fields_sql}))[0],
        found))"""


def _extract_sql(table: str, layout: PayloadLayout, *field_names: str) -> str:
    """Return the SQL equivalent of `PayloadLayout.extract`: a subquery of the table's columns and the given fields."""
    return f"""(
        SELECT ingested_at, payload, {", ".join(f"{_field_sql(layout.fields[name])} AS {name}" for name in field_names)}
        FROM {table}
        LATERAL VIEW OUTER explode({_record_sql(layout.keys_of(*field_names))}) whole_payload AS record)"""


def _staging_statements(tables: Mapping[str, str]) -> dict[str, str]:
    return {
        "stage_monitors": f"""
            SELECT ingested_at, dataset_name, payload
            FROM {_extract_sql(tables["monitor_payloads"], MONITOR_LAYOUT, "dataset_name")}
            WHERE payload IS NOT NULL""",
        "stage_alerts": f"""
            SELECT ingested_at, {_utc_date_sql("ingested_at")} AS alert_date, dataset_name, severity, payload
            FROM {_extract_sql(tables["alert_payloads"], ALERT_LAYOUT, "dataset_name", "severity")}
            WHERE payload IS NOT NULL""",
        "stage_assets": f"""
            SELECT * EXCEPT (payload), payload
            FROM {_extract_sql(tables["asset_payloads"], ASSET_LAYOUT, "dataset_name", *CATALOG_ATTRIBUTES)}
            WHERE payload IS NOT NULL""",
        "stage_metric_definitions": f"""
            SELECT * EXCEPT (payload) FROM {_extract_sql(tables["metric_definitions"], METRIC_LAYOUT, *METRIC_LAYOUT.fields)}""",
        "stage_critical_datasets": f"""
            SELECT * EXCEPT (payload) FROM {_extract_sql(tables["dataset_inventory"], INVENTORY_LAYOUT, *INVENTORY_LAYOUT.fields)}""",
    }


def _utc_date_sql(timestamp_sql: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_sql}) / 86400D)))"


def _band_sql(score_sql: str) -> str:
    return f"IF({score_sql} >= {GREEN_THRESHOLD}, 'Green', IF({score_sql} >= {YELLOW_THRESHOLD}, 'Yellow', 'Red'))"


def _mart_statements(
    views: Mapping[str, str], as_of: datetime | None
) -> dict[str, str]:
    as_of_sql = (
        "current_timestamp()"
        if as_of is None
        else f"TIMESTAMP '{to_utc(as_of).isoformat()}'"
    )
    stack_args = ", ".join(
        f"'{metric.metric_id}', '{metric.metric_name}', double({metric.weight}), double({metric.formula})"
        for metric in BUILT_IN_METRICS
    )
    return {
        "quality_360": f"""
            WITH sightings AS (
                SELECT dataset_name AS name, false AS is_alert FROM {views["stage_monitors"]}
                UNION ALL
                SELECT dataset_name, true FROM {views["stage_alerts"]}
                WHERE ingested_at >= timestamp_micros(unix_micros({as_of_sql}) - {ALERT_WINDOW // MICROSECOND})
            ), counts AS (
                SELECT name, count_if(NOT is_alert) AS monitors, count_if(is_alert) AS alerts
                FROM sightings WHERE name IS NOT NULL GROUP BY name
            ), listings AS (
                SELECT dataset_name AS name, max(struct(ingested_at, {", ".join(CATALOG_ATTRIBUTES)})) AS newest
                FROM {views["stage_assets"]}
                WHERE dataset_name IS NOT NULL AND ingested_at IS NOT NULL GROUP BY dataset_name
            )
            SELECT {_utc_date_sql(as_of_sql)} AS report_date, {", ".join(INVENTORY_COLUMNS)},
                   nvl(monitors, 0) AS monitor_count, nvl(alerts, 0) AS alert_count_7d,
                   newest.endorsed IS TRUE AS endorsed, newest.owner, newest.steward,
                   newest.lineage_present IS TRUE AS lineage_present, IF(monitors > 0, 1, 0) AS monitored_dataset_flag
            FROM {views["stage_critical_datasets"]}
            LEFT JOIN (SELECT * FROM counts FULL JOIN listings USING (name)) ON dataset_name <=> name
            WHERE is_active IS NOT FALSE""",
        "metric_scores": f"""
            SELECT report_date, dataset_id, dataset_name, domain_name,
                   stack({len(BUILT_IN_METRICS)}, {stack_args}) AS (metric_id, metric_name, weight, metric_score)
            FROM {views["quality_360"]}""",
        "dataset_scores": f"""
            SELECT *, {_band_sql("dataset_score")} AS dataset_status FROM (
                SELECT report_date, dataset_id, dataset_name, domain_name,
                       try_divide(sum(metric_score * weight), sum(weight)) AS dataset_score
                FROM {views["metric_scores"]} GROUP BY ALL)""",
        "domain_scores": f"""
            SELECT report_date, domain_name, avg(dataset_score) AS domain_score,
                   {_band_sql("avg(dataset_score)")} AS domain_status, count(*) AS dataset_count
            FROM {views["dataset_scores"]} GROUP BY ALL""",
    }


def publish_views(
    warehouse: Warehouse, as_of: datetime | None = None, prefix: str = ""
) -> dict[str, str]:
    """Create or replace the staging and mart views, and return their fully qualified names.

    The views read the underlying tables at query time. If `as_of` is None, they use the query's current timestamp.
    """
    tables = {
        table: warehouse.name(TABLE_LAYERS[table], table) for table in SCORECARD_TABLES
    }
    views = {
        view: warehouse.name(layer, prefix + view)
        for view, layer in VIEW_LAYERS.items()
    }
    for view, statement in (
        _staging_statements(tables) | _mart_statements(views, as_of)
    ).items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {views[view]} AS {statement}")
    return views
