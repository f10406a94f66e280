"""Upserts into plain Parquet, for streams that keep one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.operators.keys import deduplicate_by_key
from cohortloom.sources.files import write_parquet
from cohortloom.sources.numbered import NumberedPartitions
from cohortloom.storage import size_in_bytes

NUM_SNAPSHOT_SLOTS = 3


class _Snapshot(NamedTuple):
    batch_id: int
    slot: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the last row per key by `order_by`, or the first if not `keep_last`.

    Rewriting the table for every micro-batch would cost time proportional to its size. Each batch
    is therefore stored as a delta on top of the latest snapshot, and the deltas are compacted into
    a new snapshot once they reach the size of the old one. Snapshots and their deltas rotate through
    `NUM_SNAPSHOT_SLOTS` folders, which bounds both the retained history and the cost of finding the
    latest snapshot. A DataFrame returned by `read` stays valid until its slot is reused.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    order_by: Sequence[str]
    keep_last: bool = True

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with its deltas."""
        snapshot = max(self._snapshots(), default=None)
        if snapshot is None:
            return self._slots.read(self.schema, [])
        df = self._rows(snapshot)
        return self._reduce(df) if self._changes(snapshot).committed() else df

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. This is idempotent, so a batch can be replayed after a restart."""
        df, slot = batch_df.select(self.schema.names), 0
        if base := max(
            (
                snapshot
                for snapshot in self._snapshots()
                if snapshot.batch_id < batch_id
            ),
            default=None,
        ):
            deltas = self._changes(base)
            delta_bytes = size_in_bytes(self.spark, deltas.root)
            if delta_bytes < size_in_bytes(
                self.spark, self._in(base.slot).path(base.batch_id)
            ):
                write_parquet(self._reduce(df), deltas.path(batch_id))
                return
            df = df.unionByName(self._rows(base))
            slot = (base.slot + 1) % NUM_SNAPSHOT_SLOTS
        write_parquet(
            self._reduce(df).withColumn("snapshot", F.lit(batch_id)),
            self._slots.path(slot),
            ["snapshot"],
        )

    @property
    def _slots(self) -> NumberedPartitions:
        return NumberedPartitions(self.spark, f"{self.folder}/snapshots", "slot")

    def _in(self, slot: int) -> NumberedPartitions:
        return NumberedPartitions(self.spark, self._slots.path(slot), "snapshot")

    def _snapshots(self) -> list[_Snapshot]:
        return [
            _Snapshot(batch_id, slot)
            for slot in self._slots.committed()
            for batch_id in self._in(slot).numbers()
        ]

    def _changes(self, snapshot: _Snapshot) -> NumberedPartitions:
        return NumberedPartitions(
            self.spark, f"{self._slots.path(snapshot.slot)}/changes", "batch"
        )

    def _rows(self, snapshot: _Snapshot) -> DataFrame:
        snapshot_df = self._in(snapshot.slot).read(self.schema, [snapshot.batch_id])
        return snapshot_df.unionByName(self._changes(snapshot).read(self.schema))

    def _reduce(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self.keys, self.order_by, self.keep_last).select(
            self.schema.names
        )
