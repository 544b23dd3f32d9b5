"""Streaming ingestion of API response records into the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from trustgauge.functions.times import utc_date
from trustgauge.ingest.job import RawStore
from trustgauge.ingest.responses import (
    failed_responses,
    build_log_rows,
    parse_responses,
)
from trustgauge.operators.groups import union_all
from trustgauge.operators.joins import lookup_join
from trustgauge.runtime import cached
from trustgauge.sinks.journal import Journal
from trustgauge.sinks.table import Table
from trustgauge.sources.schemas import API_RESPONSES
from trustgauge.sources.tables import Feeds
from trustgauge.streaming.job import StreamingJob


class ResponseLanding(StreamingJob):
    """Ingests each response independently and exactly once, no matter how late a duplicate arrives."""

    @property
    def logs(self) -> dict[str, Table]:
        tables = RawStore.at(self.spark, self.location).tables
        return {feed: tables[feed] for feed in Feeds._fields}

    @property
    def quarantine(self) -> Table:
        """The table of failed responses, each stored in full with its failure reason."""
        return Table(
            self.spark,
            f"{self.location}/failed_responses",
            f"{API_RESPONSES}, reason STRING NOT NULL",
        )

    @property
    def _landed(self) -> Table:
        schema = "response_id BIGINT NOT NULL, feed STRING, fetched_at TIMESTAMP"
        return Table(self.spark, f"{self.location}/journals/responses", schema)

    def start(self, responses_df: DataFrame) -> StreamingQuery:
        journal = Journal(
            self._landed, "response_id", {**self.logs, "quarantine": self.quarantine}
        )

        def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with cached(parse_responses(journal.pending(batch_df))) as parsed_df:
                reasons_df = failed_responses(parsed_df).select("response_id", "reason")
                failed_df = lookup_join(
                    batch_df, reasons_df, ["response_id"], "inner"
                ).distinct()
                journal.append(
                    parsed_df,
                    **build_log_rows(parsed_df)._asdict(),
                    quarantine=failed_df,
                )

        return self._start(responses_df, ingest_batch)

    def daily_counts(self) -> DataFrame:
        """Count all ingested responses, failed responses and log records per feed and fetch date."""
        records_df = Feeds(*(table.read() for table in self.logs.values())).stacked()
        dfs_by_metric = {
            "response_count": self._landed.read(),
            "failed_count": self.quarantine.read(),
            "record_count": records_df.withColumnRenamed("ingested_at", "fetched_at"),
        }
        return (
            union_all(
                df.select("feed", "fetched_at", lit(True).alias(metric))
                for metric, df in dfs_by_metric.items()
            )
            .groupBy("feed", utc_date("fetched_at").alias("fetch_date"))
            .agg(*[count(metric).alias(metric) for metric in dfs_by_metric])
        )
