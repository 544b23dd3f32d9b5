"""Test helpers for building small input tables and comparing results."""

import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trustgauge.registry import build_expected_sql
from trustgauge.sources.schemas import INPUT_TABLES, PAYLOADS
from trustgauge.sources.tables import REPORT_TIME, Feeds

NOW = REPORT_TIME
TICK = timedelta(microseconds=1)
JSON_COLUMNS = {
    "unwrap_responses": "payload",
    "evaluate_maturity": "details_json",
    "scorecard_results": "details_json",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def ago(**duration):
    return NOW - timedelta(**duration)


def payload(at=ago(days=1), **fields):
    return {"ingested_at": at, "payload": json.dumps(fields)}


def raw(text, at=ago(days=1)):
    return {"ingested_at": at, "payload": text}


def make_request(request_id, job, at=NOW, **parameters):
    return {"request_id": request_id, "job": job, "requested_at": at, **parameters}


def status(check_id, status_value, env, at=ago(days=1), **extra_fields):
    return {
        "check_id": check_id,
        "status": status_value,
        "env": env,
        "updated_at": at,
        **extra_fields,
    }


def setting(env, value, at=ago(days=9), key="enforcement_mode", value_type="string"):
    return {
        "env": env,
        "config_key": key,
        "value_type": value_type,
        "value_string": value,
        "updated_at": at,
    }


def snapshot(env, blocked_reasons, at=ago(days=9), run_id="run", **extra_fields):
    return dict(
        collected_at=at,
        env=env,
        run_id=run_id,
        readiness_passed=True,
        blocked_reasons=blocked_reasons,
        **extra_fields,
    )


def response(
    response_id, body, ingest_id=1, client="observability", feed="alerts", **overrides
):
    defaults = {
        "fetched_at": ago(days=1),
        "endpoint": "/v1",
        "status_code": 200,
        "content_type": "application/json",
    }
    return dict(
        response_id=response_id,
        ingest_id=ingest_id,
        client=client,
        feed=feed,
        body=body,
        **defaults | overrides,
    )


def make_source_file(file_id, kind, file_format, text):
    return dict(
        file_id=file_id,
        kind=kind,
        file_format=file_format,
        file_path=f"{kind}/{file_id}",
        file_text=text,
    )


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts. `schema` is a DDL string or input table name. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema))),
    )


def make_df(spark, rows, schema=PAYLOADS):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def feeds(spark, monitors=(), alerts=(), assets=()):
    return Feeds(
        make_df(spark, monitors), make_df(spark, alerts), make_df(spark, assets)
    )


def write_tables(tables_dir, **tables):
    """Write all input tables to `tables_dir` as Parquet. Omitted tables are written empty."""
    Path(tables_dir).mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


def read_stored_rows(tables_dir, table):
    return pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()


def expected(tables_dir, query_name):
    """Run the query's reference SQL in DuckDB against the tables in `tables_dir` and return the rows."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            conn.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
        return conn.sql(build_expected_sql(query_name)).to_arrow_table().to_pylist()


def records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def column(df, name):
    return sorted(
        (row[name] for row in records(df)), key=lambda value: (value is not None, value)
    )


def collect_as_dict(df, key, *value_cols):
    """Collect a DataFrame as a dict mapping the `key` column to one value column or a tuple of several."""
    return {
        row[key]: (
            row[value_cols[0]]
            if len(value_cols) == 1
            else tuple(row[c] for c in value_cols)
        )
        for row in records(df)
    }


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((key, _normalize_value(item)) for key, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.timestamp()
    return float(f"{value:.11g}") if isinstance(value, float) else value


def assert_same_rows(actual_rows, expected_rows):
    """Assert that the rows match, ignoring row order. Column order and duplicate counts must also match."""
    left, right = (
        Counter(map(_normalize_value, x if isinstance(x, list) else records(x)))
        for x in (actual_rows, expected_rows)
    )
    assert (
        left == right
    ), f"unexpected: {list(left - right)[:3]}\nmissing: {list(right - left)[:3]}"


def assert_matches_sql(actual_rows, tables_dir, query_name):
    """Assert that a named query's collected rows match its reference SQL. Generated JSON is compared by value."""
    expected_rows = expected(tables_dir, query_name)
    if json_col := JSON_COLUMNS.get(query_name):
        for row in actual_rows + expected_rows:
            row[json_col] = json.dumps(json.loads(row[json_col]), sort_keys=True)
    assert expected_rows, "the tables don't exercise this query"
    assert_same_rows(actual_rows, expected_rows)


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def report(base_dir, name):
    """Read the JSON Lines records of all reports called `name` under `base_dir`."""
    files = sorted(Path(base_dir).glob(f"**/{name}/*/*.json"))
    return [
        json.loads(line)
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def inject_crash(monkeypatch, target, method_name, call=1):
    """Patch a method to raise `SimulatedCrash` on invocation number `call`. All other calls run normally."""
    original = getattr(target, method_name)
    call_counter = iter(range(1, 10**6))

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


def get_max_stage_tasks(spark, action):
    """Call `action` and return the maximum task count across its stages."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    tracker = sc.statusTracker()
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def _get_shuffle_exchanges(df):
    """Execute a DataFrame and return the shuffle Exchange nodes in its plan."""

    def find_exchanges(node):
        if "QueryStage" in node.nodeName():
            return find_exchanges(node.plan())
        exchanges = [node] if node.nodeName() == "Exchange" else []
        children = node.children()
        return exchanges + [
            exchange
            for i in range(children.size())
            for exchange in find_exchanges(children.apply(i))
        ]

    df.collect()
    return find_exchanges(df._jdf.queryExecution().executedPlan().executedPlan())


def count_shuffled_rows(df, column_name):
    """Execute a DataFrame and count the rows written by shuffles whose schema includes `column_name`."""
    exchanges = [
        node
        for node in _get_shuffle_exchanges(df)
        if column_name in list(node.schema().fieldNames())
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def count_shuffled_bytes(df):
    """Execute a DataFrame and return its total uncompressed shuffle size in bytes."""
    return sum(
        node.metrics().apply("dataSize").value() for node in _get_shuffle_exchanges(df)
    )
