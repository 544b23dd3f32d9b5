"""Response profiling and endpoint health checks based on landed API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    map_keys,
    size,
    sort_array,
    struct,
    when,
)

from trustgauge.functions.columns import pushdown_barrier, typed_lit, is_true, bind_once
from trustgauge.functions.json_text import (
    array_elements,
    json_type,
    parse_object_as_map,
)

MAX_KEYS_SHOWN = 10

# Maps JSON types to the Python type names used in the profile. Numbers become 'int' or 'float'.
_TYPE_NAMES = {
    "array": "list",
    "object": "dict",
    "string": "str",
    "boolean": "bool",
    "null": "NoneType",
}


def _to_python_type_name(kind: Column) -> Column:
    numeric_type = when(col("body").rlike("[.eE]"), "float").otherwise("int")
    mapped_type = typed_lit(_TYPE_NAMES, "MAP<STRING, STRING>")[kind]
    return (
        when(kind.isNull(), "non_json")
        .when(kind == "number", numeric_type)
        .otherwise(mapped_type)
    )


def _classify_responses(responses: DataFrame) -> DataFrame:
    """Add `ok_http` and `payload_type`. The payload type is null if the body is not parsed.

    The observability service returns HTML for unknown paths, so its responses are parsed only if their content
    type is JSON.
    """
    status = col("status_code")
    may_be_json = (col("client") != "observability") | col("content_type").contains(
        "application/json"
    )
    payload_type = when(
        status.isNotNull() & may_be_json,
        bind_once(json_type("body"), _to_python_type_name),
    )
    return responses.withColumns(
        {
            "ok_http": is_true(status.between(200, 299)),
            "payload_type": pushdown_barrier(payload_type),
        }
    )


def profile_responses(responses: DataFrame) -> DataFrame:
    """Return the HTTP status, payload type, array length and object keys of each distinct response."""
    payload_type = col("payload_type")
    keys = F.slice(
        sort_array(array_distinct(map_keys(parse_object_as_map("body")))),
        1,
        MAX_KEYS_SHOWN,
    )
    profile_df = _classify_responses(responses).select(
        "response_id",
        "endpoint",
        "status_code",
        "ok_http",
        "payload_type",
        when(payload_type == "list", size(array_elements("body"))).alias(
            "sample_count"
        ),
        when(payload_type == "dict", keys).alias("first_keys"),
    )
    # Deduplicate last to avoid shuffling response bodies.
    return profile_df.distinct()


def compute_endpoint_health(responses: DataFrame) -> DataFrame:
    """Count the distinct usable responses per client and endpoint, and flag whether the latest one is usable.

    A usable response has a 2xx status and a JSON array or object as its body.
    """
    is_usable = col("ok_http") & is_true(col("payload_type").isin("list", "dict"))
    classified_df = _classify_responses(responses).select(
        "client",
        "endpoint",
        "fetched_at",
        "response_id",
        "status_code",
        is_usable.alias("usable"),
    )
    latest_response = F.max(
        struct("fetched_at", "response_id", "status_code", "usable")
    )
    return (
        classified_df.distinct()
        .groupBy("client", "endpoint")
        .agg(
            count("*").alias("response_count"),
            count_if("usable").alias("usable_count"),
            F.max(when(col("usable"), col("fetched_at"))).alias("last_usable_at"),
            latest_response["status_code"].alias("last_status_code"),
            latest_response["usable"].alias("usable_now"),
        )
    )
