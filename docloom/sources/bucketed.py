"""Hash-bucketed keyed tables, where I/O is proportional to the size of the change or lookup.

A row's *slot* is a hash of its first key column. Each slot range is a bucket with its own directory, and files are
sorted by slot and written with small pages. A lookup reads only the buckets that contain its keys, and Parquet skips
the non-matching pages.

Changes are written as delta batches alongside the buckets and merged on read. Once the batches exceed a fraction of
the table size, incremental compaction merges them into the buckets, a few buckets per subsequent batch. Compaction
also splits buckets if the table has grown. No step rewrites more than a quarter of the buckets.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from docloom.functions.literals import sql_name
from docloom.operators.frames import latest_per_key
from docloom.operators.joins import join_summary, filter_with_late_materialization
from docloom.sources.store import Draft, Version

SLOT_BITS = 31
ROWS_PER_PAGE = 128

# Lookups with more keys than this use bucket pruning only, without page skipping.
LOOKUP_KEYS = 8192

# Up to this many rows (a 128 MB bitmap at one bit per row), a bulky table's buckets are filtered without a row shuffle.
BITMAP_ROWS = 2**30

MAX_BATCHES = 16
COMPACTION_THRESHOLD = 0.25
# Approximate number of stored rows compacted per added row while a compaction is in progress.
COMPACTION_RATE = 8

_INTERNAL_COLUMNS = ("_slot", "_write")

# Spark pushes IN lists longer than this threshold down to Parquet only as a min/max range.
_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"
_IN_FILTER_THRESHOLD = 128


def hash_slot(value: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - SLOT_BITS).cast("int")


def split_slot_ranges(count: int) -> list[range]:
    """Split the slot space into ``count`` ranges with roughly equal numbers of keys."""
    return [
        range((index << SLOT_BITS) // count, (index + 1 << SLOT_BITS) // count)
        for index in range(count)
    ]


def slot_range_index(value: Column | str, count: int) -> Column:
    """Return the index of the range from :func:`split_slot_ranges` that contains the value's slot."""
    return shiftright((hash_slot(value).cast("long") + 1) * count - 1, SLOT_BITS).cast(
        "int"
    )


def upsert(base_df: DataFrame, updates_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates_df``, which must have one row per key, into ``base_df``."""
    return join_summary(base_df, updates_df.select(*key), key, "left_anti").unionByName(
        updates_df
    )


@dataclass
class _Layout:
    """Table metadata: ``2 ** bits`` buckets with ``rows`` rows in total, and ``batches`` row counts, oldest first.

    An in-progress compaction merges the first ``sealed`` batches. So far it has rewritten ``swept`` old buckets into
    buckets addressed by ``next_bits`` bits, which contain ``next_rows`` rows.
    """

    bits: int = 2
    rows: int = 0
    batches: dict[str, int] = field(default_factory=dict)
    writes: int = 0
    sealed: int = 0
    swept: int = 0
    next_bits: int = 0
    next_rows: int = 0

    @property
    def all_rows(self) -> int:
        return self.rows + sum(self.batches.values())


@dataclass(frozen=True)
class BucketedTable:
    """A table whose rows have a non-null ``key`` and a ``deleted`` flag. The latest write for each key wins.

    Tombstones (deleted rows) are dropped during compaction unless ``keeps_deletes`` is set. Set ``bulky`` when rows
    are much larger than their keys, so that reads shuffle only the key columns of the buckets.
    """

    name: str
    key: tuple[str, ...]
    keeps_deletes: bool = field(default=False, kw_only=True)
    bulky: bool = field(default=False, kw_only=True)

    def exists(self, version: Version) -> bool:
        return self.name in version.tables

    def load(
        self, draft: Draft, rows: DataFrame, expected_rows: int | None = None
    ) -> None:
        """Overwrite the table. Counts ``rows`` to choose the number of buckets, unless ``expected_rows`` is given."""
        row_count = rows.count() if expected_rows is None else expected_rows
        layout = _Layout(_bits_for(row_count), row_count)
        stamped_df = self._stamped(rows, 0)
        draft.set_parts(
            self.name,
            self._write_buckets(draft, stamped_df, layout.bits),
            stamped_df.schema,
            asdict(layout),
        )

    def add(self, draft: Draft, rows: DataFrame) -> DataFrame | None:
        """Upsert ``rows``, which must be unique by key. Return them as stored, or None if the input is empty."""
        if not self.exists(draft):
            draft.set_parts(
                self.name, [], self._stamped(rows, 0).schema, asdict(_Layout())
            )
        batch = self.write_batch(draft, rows)
        self.attach(draft, batch)
        return (
            draft.read_parts(self.name, list(batch)).drop(*_INTERNAL_COLUMNS)
            if batch
            else None
        )

    def write_batch(self, draft: Draft, rows: DataFrame) -> dict[str, int]:
        """Write a batch that is not visible until attached. Return ``{part: row_count}``, or ``{}`` if it is empty."""
        layout = self._layout(draft)
        clustered_df = self._arranged(
            self._stamped(rows, layout.writes + 1), layout.bits
        ).drop("_bucket")
        (part,) = draft.write_parts(
            self.name, clustered_df, rows_per_page=ROWS_PER_PAGE
        )
        return (
            {part: row_count}
            if (row_count := draft.read_parts(self.name, [part]).count())
            else {}
        )

    def attach(self, draft: Draft, batches: Mapping[str, int]) -> None:
        """Make batches visible. They must have disjoint keys and have been written against the current table state."""
        if not batches:
            return
        layout = self._layout(draft)
        buckets = self.buckets(draft)
        if (
            not layout.sealed
            and sum(layout.batches.values()) > COMPACTION_THRESHOLD * layout.rows
        ):
            layout.sealed, layout.next_bits = len(layout.batches), max(
                layout.bits, _bits_for(layout.all_rows)
            )
        if layout.sealed:
            buckets = self._sweep(draft, layout, sum(batches.values()))
        if len(layout.batches) - layout.sealed >= MAX_BATCHES:
            self._merge_newest(draft, layout)
        layout.batches, layout.writes = {**layout.batches, **batches}, layout.writes + 1
        draft.set_parts(self.name, [*buckets, *layout.batches], notes=asdict(layout))

    def rows(self, version: Version, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, including tombstones. ``keys_df`` optionally filters on leading key columns."""
        if keys_df is None:
            return self._current(version, self.buckets(version), "TRUE")
        return self._current(version, *self._lookup(version, keys_df), keys_df)

    def live_rows(
        self, version: Version, keys_df: DataFrame | None = None
    ) -> DataFrame:
        return self.rows(version, keys_df).filter("NOT deleted")

    def rows_in(self, version: Version, slots: range) -> DataFrame:
        """Return the current rows in a slot range."""
        return self._current(
            version, self._buckets_in(version, slots), _slot_range_predicate(slots)
        )

    def stored_near(self, version: Version, keys_df: DataFrame) -> DataFrame:
        """Return all stored rows for these keys, including superseded ones. May also include rows for other keys."""
        buckets, condition = self._lookup(version, keys_df)
        return version.read_parts(
            self.name, [*buckets, *self._layout(version).batches]
        ).filter(condition)

    def buckets(self, version: Version) -> list[str]:
        batches = self._layout(version).batches
        return [part for part in version.parts(self.name) if part not in batches]

    def _layout(self, version: Version) -> _Layout:
        return _Layout(**version.notes(self.name))

    def _buckets_in(self, version: Version, slots: range) -> list[str]:
        bucket_ranges = (
            (part, _bucket_slot_range(_parse_bucket_id(part)))
            for part in self.buckets(version)
        )
        return [
            part
            for part, part_slots in bucket_ranges
            if part_slots.start < slots.stop and slots.start < part_slots.stop
        ]

    def _current(
        self,
        version: Version,
        buckets: Sequence[str],
        condition: str,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys_df is None
                else join_summary(
                    rows, keys_df.distinct(), keys_df.columns, "left_semi"
                )
            )

        layout = self._layout(version)
        batches = list(layout.batches)
        needs_large_join = bool(batches) if keys_df is None else condition == "TRUE"
        if not (
            self.bulky
            and buckets
            and needs_large_join
            and layout.all_rows <= BITMAP_ROWS
        ):
            return filter_by_keys(
                self._overlaid(version, buckets, batches, condition).drop(
                    *_INTERNAL_COLUMNS
                )
            )
        changes_df = self._overlaid(version, [], batches, condition)

        def filter_unchanged(rows: DataFrame) -> DataFrame:
            return join_summary(
                filter_by_keys(rows),
                changes_df.select(*self.key),
                self.key,
                "left_anti",
            )

        unchanged_df = filter_with_late_materialization(
            version.read_parts(self.name, buckets).filter(condition),
            self.key,
            filter_unchanged,
        )
        return unchanged_df.unionByName(filter_by_keys(changes_df)).drop(
            *_INTERNAL_COLUMNS
        )

    def _overlaid(
        self,
        version: Version,
        buckets: Sequence[str],
        batches: Sequence[str],
        condition: str,
    ) -> DataFrame:
        """Merge the batches over the buckets on read. Bucket rows are only filtered, never aggregated by key."""
        if not batches:
            return version.read_parts(self.name, buckets).filter(condition)
        changes_df = version.read_parts(self.name, batches).filter(condition)
        changes_df = (
            latest_per_key(changes_df, self.key, "_write").select(changes_df.columns)
            if len(batches) > 1
            else changes_df
        )
        if not buckets:
            return changes_df
        return upsert(
            version.read_parts(self.name, buckets).filter(condition),
            changes_df,
            self.key,
        )

    def _lookup(self, version: Version, keys_df: DataFrame) -> tuple[list[str], str]:
        """Return the buckets that may contain the keys, and a SQL predicate for Parquet page skipping."""
        layout = self._layout(version)
        buckets = self.buckets(version)
        first_key_col = self.key[0]
        # With more keys than this, nearly every page contains one, so page skipping no longer helps.
        max_keys = min(LOOKUP_KEYS, 2 * layout.all_rows // ROWS_PER_PAGE)
        if max_keys <= 2**layout.bits:
            return buckets, "TRUE"
        cast_key = col(sql_name(first_key_col)).cast(
            version.schema(self.name)[first_key_col].dataType
        )
        slots_df = keys_df.select(hash_slot(cast_key).alias("_slot"))
        collected_slots = sorted(
            slot for (slot,) in slots_df.distinct().take(max_keys + 1)
        )
        max_bits = max(layout.bits, layout.next_bits)
        bucket_ids = {
            (slot | 1 << SLOT_BITS) >> SLOT_BITS - max_bits for slot in collected_slots
        }
        if len(collected_slots) <= max_keys:
            conf = version.root.spark.conf
            conf.set(
                _IN_FILTER_THRESHOLD_KEY,
                max(int(conf.get(_IN_FILTER_THRESHOLD_KEY)), _IN_FILTER_THRESHOLD),
            )
            in_filters = (
                f"_slot IN ({', '.join(map(str, chunk))})"
                for chunk in batched(collected_slots, _IN_FILTER_THRESHOLD)
            )
            condition = " OR ".join(in_filters) or "FALSE"
        else:
            condition = "TRUE"
            if len(bucket_ids) < 2**max_bits:
                bucket_ids = {
                    bucket_id
                    for (bucket_id,) in slots_df.select(_bucket_id(max_bits))
                    .distinct()
                    .collect()
                }
        bucket_ids |= {bucket_id >> max_bits - layout.bits for bucket_id in bucket_ids}
        return [
            part for part in buckets if _parse_bucket_id(part) in bucket_ids
        ], condition

    def _sweep(self, draft: Draft, layout: _Layout, added_rows: int) -> list[str]:
        """Compact the sealed batches into the next few buckets, and return the updated list of all buckets."""
        num_buckets = 2**layout.bits
        sealed_batches = list(layout.batches)[: layout.sealed]
        stride = min(
            max(num_buckets * COMPACTION_RATE * added_rows // layout.all_rows, 1),
            num_buckets // 4,
        )
        stop = min(layout.swept + stride, num_buckets)
        slots = range(
            layout.swept << SLOT_BITS - layout.bits, stop << SLOT_BITS - layout.bits
        )
        old_buckets = self._buckets_in(draft, slots)
        compacted_df = self._overlaid(
            draft, old_buckets, sealed_batches, _slot_range_predicate(slots)
        ).filter(f"{self.keeps_deletes} OR NOT deleted")
        new_buckets = self._write_buckets(draft, compacted_df, layout.next_bits)
        layout.swept, layout.next_rows = (
            stop,
            layout.next_rows + draft.read_parts(self.name, new_buckets).count(),
        )
        if stop == num_buckets:
            layout.batches = {
                part: row_count
                for part, row_count in layout.batches.items()
                if part not in sealed_batches
            }
            layout.bits, layout.rows = layout.next_bits, layout.next_rows
            layout.sealed = layout.swept = layout.next_bits = layout.next_rows = 0
        return sorted({*self.buckets(draft), *new_buckets} - {*old_buckets})

    def _merge_newest(self, draft: Draft, layout: _Layout) -> None:
        """Merge the newer half of the unsealed batches into one.

        Older batches are included while they are no larger than the selection so far, to limit write amplification.
        """
        older = list(layout.batches)[layout.sealed :]
        to_merge = []
        batch_size = layout.batches.get
        while older and (
            len(to_merge) <= len(older)
            or batch_size(older[-1]) <= sum(map(batch_size, to_merge))
        ):
            to_merge.append(older.pop())
        merged_df = self._arranged(
            self._overlaid(draft, [], to_merge, "TRUE"), layout.bits
        ).drop("_bucket")
        (part,) = draft.write_parts(self.name, merged_df, rows_per_page=ROWS_PER_PAGE)
        unmerged = {
            batch: row_count
            for batch, row_count in layout.batches.items()
            if batch not in to_merge
        }
        layout.batches = unmerged | {part: draft.read_parts(self.name, [part]).count()}

    def _stamped(self, rows: DataFrame, write_seq: int) -> DataFrame:
        return rows.withColumns(
            {
                "_slot": hash_slot(sql_name(self.key[0])),
                "_write": lit(write_seq).cast("long"),
            }
        )

    def _arranged(self, rows: DataFrame, bits: int) -> DataFrame:
        """Partition by bucket and sort by slot. Rebalancing splits skewed buckets and coalesces small ones."""
        rebalanced_df = rows.withColumn("_bucket", _bucket_id(bits)).hint(
            "rebalance", col("_bucket")
        )
        return rebalanced_df.sortWithinPartitions("_bucket", "_slot")

    def _write_buckets(self, draft: Draft, rows: DataFrame, bits: int) -> list[str]:
        return draft.write_parts(
            self.name,
            self._arranged(rows, bits),
            by="_bucket",
            rows_per_page=ROWS_PER_PAGE,
        )


def _bits_for(rows: int) -> int:
    """Return log2 of the bucket count, which scales with sqrt(rows): 16 buckets for 500,000 rows, 32,768 for 10**12."""
    return max(rows.bit_length() // 2 - 5, 2)


def _bucket_id(bits: int) -> Column:
    """Return the top ``bits`` bits of the slot, prefixed with a sentinel 1 bit that encodes their length."""
    return expr(f"(_slot >> {SLOT_BITS - bits}) + {2**bits}")


def _parse_bucket_id(bucket: str) -> int:
    return int(bucket.rpartition("=")[2])


def _bucket_slot_range(number: int) -> range:
    shift = SLOT_BITS + 1 - number.bit_length()
    return range((number << shift) - 2**SLOT_BITS, (number + 1 << shift) - 2**SLOT_BITS)


def _slot_range_predicate(slots: range) -> str:
    return f"_slot BETWEEN {slots.start} AND {slots.stop - 1}"
