"""Keyed upserts on plain Parquet, applied one batch at a time and idempotent per batch ID."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trustgauge.filesystem import Folder
from trustgauge.operators.groups import max_row_per_key
from trustgauge.operators.joins import broadcast_if_small, lookup_join
from trustgauge.sinks.table import align_to_schema
from trustgauge.sources.tables import create_empty_df

_VERSION_DIGITS = 12


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each batch writes only its changed rows as a new version, which is committed once its marker file exists.
    Reads return the latest row per key. A full snapshot is written every `snapshot_every` versions, so a read
    never opens more than that many directories, and earlier changes and snapshots can be expired.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 20

    def _markers(self) -> Folder:
        return Folder(self.spark, f"{self.location}/_applied")

    def _path(self, kind: str, version: int) -> str:
        return f"{self.location}/{kind}/version={version}"

    def _combined(
        self, snapshot_version: int, end_version: int, keys: DataFrame | None = None
    ) -> DataFrame:
        """Merge a snapshot (empty for version 0) with subsequent changes up to and including `end_version`."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df if keys is None else lookup_join(df, keys, keys.columns, "left_semi")
            )

        if snapshot_version:
            base = filter_by_keys(
                self.spark.read.schema(self.schema).parquet(
                    self._path("snapshots", snapshot_version)
                )
            )
        else:
            base = create_empty_df(self.spark, self.schema)
        if end_version == snapshot_version:
            return base
        reader = self.spark.read.schema(f"{self.schema}, version INT").option(
            "basePath", f"{self.location}/changes"
        )
        updates = filter_by_keys(
            reader.parquet(
                *[
                    self._path("changes", version + 1)
                    for version in range(snapshot_version, end_version)
                ]
            )
        )
        if end_version - snapshot_version > 1:
            value_columns = [
                column for column in base.columns if column not in self.keys
            ]
            updates = max_row_per_key(updates, self.keys, ["version", *value_columns])
        updates = updates.select(*base.columns)
        return (
            updates.unionByName(lookup_join(base, updates, self.keys, "left_anti"))
            if snapshot_version
            else updates
        )

    def applied_batches(self) -> dict[str, int]:
        """Return a mapping of applied batch IDs to their versions, oldest first."""
        markers = (marker.split("-", 1) for marker in self._markers().names())
        return {unquote(batch_id): int(version) for version, batch_id in markers}

    def _version(self, batch_id: str | int | None = None) -> int:
        """Return the version written by `batch_id`, or the latest version if omitted. Return 0 if there is none."""
        batch_pattern = "*" if batch_id is None else quote(str(batch_id), safe="")
        marker = self._markers().last_name(f"{'?' * _VERSION_DIGITS}-{batch_pattern}")
        return int(marker[:_VERSION_DIGITS]) if marker else 0

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to `matching`, which has a subset of the key columns.

        Unmatched rows are dropped during the scan, so a small batch doesn't shuffle a large table.
        """
        latest_version = self._version()
        keys = (
            broadcast_if_small(matching.distinct())
            if latest_version and matching is not None
            else None
        )
        return self._combined(
            latest_version - latest_version % self.snapshot_every, latest_version, keys
        )

    def changes(self, batch_id: str | int) -> DataFrame:
        """Return the rows written by an applied batch."""
        return self.spark.read.schema(self.schema).parquet(
            self._path("changes", self._version(batch_id))
        )

    def upsert(self, df: DataFrame, batch_id: str | int) -> bool:
        """Upsert `df`, which must have one row per key. Skip the batch and return False if it was already applied."""
        if self._version(batch_id):
            return False
        version = self._version() + 1
        updates = align_to_schema(df, StructType.fromDDL(self.schema))
        updates.write.mode("overwrite").parquet(self._path("changes", version))
        if version % self.snapshot_every == 0:
            snapshot = self._combined(version - self.snapshot_every, version)
            snapshot.write.mode("overwrite").parquet(self._path("snapshots", version))
        self._markers().mark(
            f"{version:0{_VERSION_DIGITS}d}-{quote(str(batch_id), safe='')}"
        )
        return True
