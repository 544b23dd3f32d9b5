"""Job requests and their parameters."""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from trustgauge.functions.text import default_if_empty
from trustgauge.sources.schemas import JOB_REQUESTS
from trustgauge.sources.tables import create_single_row_df

UNKNOWN_ENVIRONMENT = "unknown"


def create_single_request(
    spark: SparkSession, job: str, request_id: int | None = None, **parameters: object
) -> DataFrame:
    """Create a one-row request DataFrame with the current timestamp. `request_id` defaults to epoch nanoseconds."""
    schema = StructType.fromDDL(JOB_REQUESTS)
    if unknown_parameters := parameters.keys() - set(schema.names):
        raise ValueError(
            f"unknown job parameters: {', '.join(sorted(unknown_parameters))}"
        )
    request_id = time.time_ns() if request_id is None else request_id
    values = {
        "request_id": request_id,
        "job": job,
        "requested_at": datetime.now(timezone.utc),
        **parameters,
    }
    return create_single_row_df(spark).select(
        [lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema]
    )


def filter_requests_by_job(
    requests_df: DataFrame, job: str, default_env: str = UNKNOWN_ENVIRONMENT
) -> DataFrame:
    """Return the requests for `job`, filling in a missing environment with `default_env`."""
    return requests_df.where(col("job") == job).withColumn(
        "env", default_if_empty("env", default_env)
    )


def get_distinct_environments(requests_df: DataFrame) -> DataFrame:
    """Return the distinct environments across all job requests as the column `env`."""
    return requests_df.select(
        default_if_empty("env", UNKNOWN_ENVIRONMENT).alias("env")
    ).distinct()


def get_accepted_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed requests whose `problem` is null."""
    return parsed_df.where(col("problem").isNull())


def get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed requests with a non-null `problem` as (request_id, env, reason)."""
    rejection_reason = col("problem")
    return parsed_df.where(rejection_reason.isNotNull()).select(
        "request_id", "env", rejection_reason.alias("reason")
    )
