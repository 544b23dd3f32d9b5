"""Parse API responses from the monitoring and catalog services into individual records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_string,
    isnotnull,
    lit,
    posexplode_outer,
    raise_error,
    struct,
    to_json,
    transform,
    when,
)

from trustgauge.functions.columns import built_once, pushdown_barrier, bind_once
from trustgauge.functions.json_text import (
    array_elements,
    parse_array_fields,
    extract_json_elements,
    json_type,
)
from trustgauge.operators.joins import broadcast_if_small, lookup_join
from trustgauge.sources.payloads import Field, PayloadLayout
from trustgauge.sources.tables import Feeds

# Envelope keys that may hold the record array for each client, in order of precedence.
ENVELOPE_KEYS = {
    "observability": ("results", "data", "items"),
    "catalog": ("results", "data", "objects"),
    "sdk": ("items", "results", "data", "monitors", "alerts", "issues", "metrics"),
}

_MIN_HTTP_ERROR_STATUS = 400
_RESPONSE_COLUMNS = ("response_id", "ingest_id", "fetched_at", "feed")
_RECORD_LAYOUT = PayloadLayout(record_id=Field("id"), record_value=Field("value"))


def _extract_envelope_array(envelope: Column) -> Column:
    """Return the first array found under the envelope keys for the row's client."""
    arrays_by_client = {
        client: coalesce(*[envelope[key] for key in keys])
        for client, keys in ENVELOPE_KEYS.items()
    }
    client = col("client")
    return (
        when(client == "sdk", arrays_by_client["sdk"])
        .when(client == "catalog", arrays_by_client["catalog"])
        .otherwise(arrays_by_client["observability"])
    )


def _extract_elements(body: Column) -> Column:
    """Extract array or envelope elements as strings. A scalar yields one element, and a non-envelope object null."""
    envelope = parse_array_fields(
        body, [key for keys in ENVELOPE_KEYS.values() for key in keys]
    )
    body_type = col("body_type")
    json_array = when(body_type == "array", body).otherwise(
        concat(lit("["), body, lit("]"))
    )
    return when(
        body_type == "object", bind_once(envelope, _extract_envelope_array)
    ).otherwise(array_elements(json_array))


def _wrap_as_object(element: Column) -> Column:
    """Wrap a non-object element as {"value": text}, leaving objects unchanged."""
    return (
        when(element.startswith("{"), element)
        .when(element.startswith('"'), concat(lit('{"value":'), element, lit("}")))
        .otherwise(to_json(struct(element.alias("value"))))
    )


@built_once
def _get_failure_reason() -> Column:
    """Return the response's failure reason, or null if it is valid."""
    status = col("status_code")
    return (
        when(status.isNull(), "no reply")
        .when(status >= _MIN_HTTP_ERROR_STATUS, format_string("HTTP status %d", status))
        .when(col("body_type").isNull(), "the body is not valid JSON")
    )


@built_once
def _extract_records() -> Column:
    """Extract a response's records as JSON strings.

    An object without a record array is a single record, and a failed response has none. For the SDK client,
    non-object values are wrapped as {"value": text}. For other clients, non-object elements pass through
    unchanged and scalar bodies are ignored.
    """
    body_type = col("body_type")
    is_sdk = col("client") == "sdk"
    has_records = _get_failure_reason().isNull() & (
        body_type.isin("object", "array") | (is_sdk & (body_type != "null"))
    )
    records = transform(
        extract_json_elements("body", _extract_elements),
        lambda element: when(is_sdk, _wrap_as_object(element)).otherwise(element),
    )
    return when(has_records, coalesce(records, array("body"))).otherwise(array())


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate responses. Duplicate IDs are found first so that only their bodies are shuffled."""
    id_counts = responses.groupBy("response_id").count()
    duplicate_ids = broadcast_if_small(
        id_counts.where(col("count") > 1).select("response_id")
    )
    duplicates_df = responses.join(duplicate_ids, "response_id", "left_semi")
    return responses.join(duplicate_ids, "response_id", "left_anti").unionByName(
        duplicates_df.distinct()
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each distinct response from the three feeds into its `records` and `failure` reason, if any."""
    feed_responses = responses.where(col("feed").isin(*Feeds._fields))
    return (
        _deduplicate_responses(
            feed_responses.select(*_RESPONSE_COLUMNS, "client", "status_code", "body")
        )
        .withColumn("body_type", pushdown_barrier(json_type("body")))
        .select(
            *_RESPONSE_COLUMNS,
            _get_failure_reason().alias("failure"),
            _extract_records().alias("records"),
        )
    )


def filter_ingest_responses(responses: DataFrame) -> DataFrame:
    """Keep the responses fetched by an ingest, excluding probes."""
    return responses.where(col("ingest_id").isNotNull())


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per record, with its zero-based `ordinal` and `payload`."""
    # A non-outer explode would make Catalyst infer a filter on the array, parsing every body twice.
    records = parsed_df.select(
        *_RESPONSE_COLUMNS, posexplode_outer("records").alias("ordinal", "payload")
    )
    return records.where(col("ordinal").isNotNull())


def build_log_rows(parsed_df: DataFrame) -> Feeds:
    """Build the rows to append to each raw log, using the fetch time as `ingested_at`."""
    return Feeds.split(
        explode_records(parsed_df).withColumnRenamed("fetched_at", "ingested_at")
    )


def unwrap_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Return every record with its `id` and `value` fields. Failed responses are skipped, or raise if `strict`."""
    parsed_df = parse_responses(responses)
    if strict:
        error = raise_error(
            format_string("response %d failed: %s", "response_id", "failure")
        )
        parsed_df = parsed_df.withColumn(
            "records", when(isnotnull("failure"), error).otherwise(col("records"))
        )
    records = _RECORD_LAYOUT.extract(
        explode_records(parsed_df), "record_id", "record_value"
    )
    return records.select(
        "response_id",
        "ordinal",
        "ingest_id",
        "feed",
        "record_id",
        "record_value",
        "payload",
    )


def failed_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the failed responses with their failure reasons."""
    failure = col("failure")
    return parsed_df.where(failure.isNotNull()).select(
        "ingest_id", "response_id", "feed", failure.alias("reason")
    )


def filter_successful_ingests(parsed_df: DataFrame) -> DataFrame:
    """Keep the responses from ingests with no failures, since a partial ingest would distort the counts."""
    failed_ingest_ids = failed_responses(parsed_df).select("ingest_id").distinct()
    return lookup_join(
        filter_ingest_responses(parsed_df),
        failed_ingest_ids,
        ["ingest_id"],
        "left_anti",
    )
