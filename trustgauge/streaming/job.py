"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trustgauge.runtime import cached, session_settings, get_shuffle_partitions
from trustgauge.sinks.keyed_table import KeyedTable
from trustgauge.sinks.table import Table

BatchHandler = Callable[[DataFrame, int], None]

# State is never evicted, so it is stored on disk in RocksDB with changelog checkpointing. Values already set
# on the session take precedence over these defaults.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one partition per micro-batch. A retried batch overwrites its own partition."""

    table: Table

    def _partition(self, batch_id: int) -> Table:
        return replace(
            self.table, location=f"{self.table.location}/batch_id={batch_id}"
        )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._partition(batch_id).replace(rows)

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that stores its tables and checkpoint under `location`.

    With a trigger `interval` such as '1 minute', it runs until stopped. Without one, it processes all available
    data and terminates.
    """

    spark: SparkSession
    location: str
    interval: str | None = None

    def _keyed_table(self, name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.location}/{name}", schema, keys)

    def _batch_log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(Table(self.spark, f"{self.location}/{name}", schema))

    def _start(
        self, rows: DataFrame, batch_handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of `rows` to `batch_handler`, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode(output_mode)
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            get_shuffle_partitions(self.spark)
        )
        with session_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.location}/checkpoint"
            ).start()

    def _start_upserts(
        self,
        aggregated_df: DataFrame,
        table: KeyedTable,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        then: BatchHandler | None = None,
    ) -> StreamingQuery:
        """Upsert the changed rows of a streaming aggregation into `table`, applying `prepare` first if given.

        `then` is an optional post-upsert callback that receives the rows stored for each batch.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if prepare else nullcontext(batch_df) as rows:
                if not table.upsert(prepare(rows) if prepare else rows, batch_id):
                    # The batch was written before a restart, but must still be evaluated to advance the state store.
                    rows.write.format("noop").mode("append").save()
            if then:
                then(table.changes(batch_id), batch_id)

        return self._start(aggregated_df, upsert_batch, "update")
