"""A version-guarded table with expiring tombstones and metadata-only purges.

Tombstones are stored separately from live rows, partitioned by expiry period. A purge drops whole partitions and
rewrites nothing. In the live table, a delete writes a key-only delete marker if the row exists, and both are removed
the next time their bucket is compacted. A row therefore stays deleted after its tombstone is purged.
"""

from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from docloom.functions.dates import epoch_seconds
from docloom.session import run_concurrently
from docloom.sources.bucketed import upsert
from docloom.sources.scratch import working_tables
from docloom.sources.store import Draft, Version
from docloom.streaming.keyed_table import KeyedTable

# A tombstone is kept for at most one period beyond its retention.
PERIODS_PER_RETENTION = 4
PARTITIONS_PER_PERIOD = 16

_EXPIRY_COLUMN = "_expired_by"


@dataclass(frozen=True)
class ExpiringTable:
    """A table of ``KeyedTable`` rows with a ``committed_at`` column, from which ``retention`` is measured."""

    name: str
    key: tuple[str, ...]
    retention: timedelta

    @property
    def live(self) -> KeyedTable:
        return KeyedTable(self.name, self.key, keeps_deletes=False)

    @property
    def tombstones(self) -> str:
        return f"{self.name}_tombstones"

    def rows(self, version: Version) -> DataFrame:
        """Return the live rows, plus the latest unpurged tombstone for each key without a live row."""
        return upsert(
            self.live.winners(version.read(self.tombstones)),
            self.live.live_rows(version),
            self.key,
        )

    def merge(self, draft: Draft, changes: DataFrame) -> None:
        """Apply the changes that are newer than both the live rows and the tombstones."""
        is_new_table = not self.live.exists(draft)
        if is_new_table:
            draft.set_parts(self.tombstones, [], changes.schema)
        if (
            newer_changes := self.live.guard(
                draft, changes, draft.read(self.tombstones)
            )
        ) is None:
            return
        with working_tables(draft.root.spark, release_shuffles=False) as materialize:
            accepted = materialize(newer_changes)
            deletes, writes = accepted.filter("deleted"), accepted.filter("NOT deleted")
            if not is_new_table:
                delete_markers = self.live.live_rows(
                    draft, deletes.select(*self.key)
                ).selectExpr(*self.key, "TRUE AS deleted")
                writes = writes.unionByName(delete_markers, allowMissingColumns=True)
            run_concurrently(
                draft.root.spark,
                lambda: self.live.add(draft, writes),
                lambda: self._bury(draft, deletes),
            )

    def purge(self, draft: Draft, now: datetime) -> None:
        """Drop the partitions whose tombstones have all expired."""
        now_seconds = (now - datetime(1970, 1, 1)).total_seconds()
        draft.set_parts(
            self.tombstones,
            [
                part
                for part in draft.parts(self.tombstones)
                if _parse_partition_expiry(part) > now_seconds
            ],
        )

    def _bury(self, draft: Draft, deletes: DataFrame) -> None:
        """Append tombstones and, in the same write, compact any expiry period that has too many parts."""
        parts_by_period = defaultdict(list)
        for part in draft.parts(self.tombstones):
            parts_by_period[_parse_partition_expiry(part)].append(part)
        parts_to_compact = [
            part
            for parts in parts_by_period.values()
            if len(parts) >= PARTITIONS_PER_PERIOD
            for part in parts
        ]

        retention_seconds = int(self.retention.total_seconds())
        period = max(retention_seconds // PERIODS_PER_RETENTION, 1)
        end_of_period = (
            floor((floor(epoch_seconds("committed_at")) + retention_seconds) / period)
            + 1
        ) * period
        df = deletes.unionByName(draft.read_parts(self.tombstones, parts_to_compact))
        df = df.withColumn(_EXPIRY_COLUMN, end_of_period.cast("long")).hint(
            "rebalance", col(_EXPIRY_COLUMN)
        )
        kept_parts = [
            part
            for part in draft.parts(self.tombstones)
            if part not in parts_to_compact
        ]
        draft.set_parts(
            self.tombstones,
            [*kept_parts, *draft.write_parts(self.tombstones, df, by=_EXPIRY_COLUMN)],
        )


def _parse_partition_expiry(part: str) -> int:
    return int(part.rpartition("=")[2])
