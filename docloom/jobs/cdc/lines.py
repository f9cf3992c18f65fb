"""Replicate order lines from the change log.

Each job processes all available changes and returns the final state. Rerunning with the same ``output`` resumes
the stream. With a trigger interval in ``every`` (such as ``"1 minute"``), the job runs continuously.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from docloom.domain.replicas import LINES
from docloom.domain.tables import SNAPSHOT_COMMIT, load_stream, load_tables
from docloom.functions.literals import sql_literal
from docloom.session import run_concurrently
from docloom.sources.store import Draft, Store, Version
from docloom.streaming.expiring import ExpiringTable
from docloom.streaming.replica import load_snapshot, needs_snapshot, quarantine
from docloom.streaming.runner import run_stream


def cdc_versioned_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Build order lines from the change log only. Deletes are kept as tombstones so late writes can't restore rows."""
    store = Store(spark, output)
    run_stream(load_stream(spark, source, "change_log"), store, _merge_lines, every)
    return LINES.rows(store.current()).select(
        *LINES.key, "commit_no", "deleted", *LINES.columns
    )


def cdc_snapshot_cutover(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    commit_no: int = SNAPSHOT_COMMIT,
) -> DataFrame:
    """Load the order lines snapshot, then stream the changes committed after it."""
    store = Store(spark, output)
    if needs_snapshot(store, commit_no):
        with store.publish() as draft:
            load_snapshot(
                draft, [LINES], load_tables(spark, source, [LINES.name]), commit_no
            )
    post_snapshot_log = load_stream(spark, source, "change_log").filter(
        f"commit_no > {commit_no}"
    )
    run_stream(post_snapshot_log, store, _merge_lines, every)
    return LINES.live_rows(store.current()).select(
        *LINES.key, "commit_no", *LINES.columns
    )


def cdc_tombstone_expiry(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    retention_hours: int = 120,
) -> DataFrame:
    """Apply the change log in arrival order, bounding state by expiring tombstones after the retention period.

    Changes whose lag exceeds the retention period are quarantined, since they could undo a delete whose tombstone
    has been purged.
    """
    table = ExpiringTable(LINES.name, LINES.key, timedelta(hours=retention_hours))
    too_late_sql = f"arrived_at > committed_at + INTERVAL {retention_hours} HOURS"

    def apply_batch(log: DataFrame, draft: Draft) -> None:
        on_time_changes = log.filter(
            f"{LINES.is_change} AND {LINES.has_key} AND NOT {too_late_sql}"
        )
        run_concurrently(
            spark,
            lambda: table.merge(draft, LINES.changes(on_time_changes)),
            lambda: quarantine(draft, LINES, log, too_late=too_late_sql),
            lambda: _update_high_watermarks(draft, on_time_changes),
        )

    store = Store(spark, output)
    log = load_stream(spark, source, "change_log")
    run_stream(
        log,
        store,
        apply_batch,
        every,
        settle=lambda draft: _purge_tombstones(draft, table),
    )
    current_version = store.current()
    lines = table.rows(current_version)
    if latest_commit_time := _get_high_watermark(current_version, "committed_at"):
        lines = lines.filter(
            f"NOT deleted OR committed_at >= {sql_literal(latest_commit_time - table.retention)}"
        )
    return lines.select(*LINES.key, "commit_no", "committed_at", "deleted", "quantity")


def _merge_lines(log: DataFrame, draft: Draft) -> None:
    run_concurrently(
        draft.root.spark,
        lambda: LINES.merge(draft, LINES.changes(log)),
        lambda: quarantine(draft, LINES, log),
    )


def _update_high_watermarks(draft: Draft, changes: DataFrame) -> None:
    """Store the latest commit and arrival times seen so far as ISO 8601 strings in the draft's properties."""
    max_timestamps = changes.selectExpr(
        "max(committed_at) AS committed_at", "max(arrived_at) AS arrived_at"
    ).first()
    for name, timestamp in max_timestamps.asDict().items():
        if timestamp:
            draft.properties[name] = max(
                timestamp.isoformat(), draft.properties.get(name, "")
            )


def _purge_tombstones(draft: Draft, table: ExpiringTable) -> None:
    # A change's arrival time can slightly precede its commit time, so only the earlier watermark is safe to purge by.
    if _get_high_watermark(draft, "committed_at"):
        table.purge(
            draft,
            min(
                _get_high_watermark(draft, "committed_at"),
                _get_high_watermark(draft, "arrived_at"),
            ),
        )


def _get_high_watermark(version: Version, name: str) -> datetime | None:
    return (
        datetime.fromisoformat(version.properties[name])
        if name in version.properties
        else None
    )
