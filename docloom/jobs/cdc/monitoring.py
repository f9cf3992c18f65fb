"""CDC monitoring reports: delivery lag, changes rejected by the version guard, and parent update fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from docloom.domain.orders import RELATIONSHIPS, join_order_lines
from docloom.domain.replicas import LINES, REPLICAS
from docloom.domain.tables import SNAPSHOT_COMMIT, load, load_stream
from docloom.functions.dates import seconds_between
from docloom.functions.literals import sql_literal
from docloom.operators.running import running
from docloom.sources.scratch import materialize
from docloom.sources.store import Draft, Store
from docloom.streaming.history import filter_new_rows
from docloom.streaming.runner import run_stream

_REPORT_KEY = ("source_table", "arrival_day")


def cdc_lag_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a report of deliveries, distinct changes, lag and progress per source table and arrival day.

    No watermark is used because the report must include late rows.
    """
    deliveries = load_stream(spark, source, "change_log").select(
        "source_table",
        expr("date(arrived_at) AS arrival_day"),
        "change_id",
        "commit_no",
        seconds_between("committed_at", "arrived_at").alias("lag"),
    )
    store = Store(spark, output)
    run_stream(deliveries, store, _update_lag_report, every)
    return store.read("report").selectExpr(
        *_REPORT_KEY,
        "deliveries",
        "change_count",
        "double(max_lag) AS max_lag_seconds",
        "double(total_lag) / change_count AS mean_lag_seconds",
        "max_commit_no",
    )


def _update_lag_report(batch: DataFrame, draft: Draft) -> None:
    """Merge a micro-batch into the report. Every row is a delivery; changes are deduplicated against ``seen``."""
    new_changes = draft.append(
        "seen", filter_new_rows(draft, "seen", batch.distinct(), "change_id")
    )
    metrics = batch.selectExpr(*_REPORT_KEY, "1L AS deliveries").unionByName(
        new_changes.selectExpr(
            *_REPORT_KEY,
            "1L AS change_count",
            "lag AS total_lag",
            "lag AS max_lag",
            "commit_no AS max_commit_no",
        ),
        allowMissingColumns=True,
    )
    if draft.parts("report"):
        metrics = metrics.unionByName(draft.read("report"))
    sum_exprs = (
        F.sum(name).alias(name) for name in ("deliveries", "change_count", "total_lag")
    )
    max_exprs = (F.max(name).alias(name) for name in ("max_lag", "max_commit_no"))
    draft.write("report", metrics.groupBy(*_REPORT_KEY).agg(*sum_exprs, *max_exprs))


def cdc_version_guard_audit(spark: SparkSession, source: str) -> DataFrame:
    """List order line changes that the version guard rejects because a newer version or a tombstone arrived first."""
    changes = load(spark, source, "change_log").filter(
        f"{LINES.is_change} AND {LINES.has_key}"
    )
    distinct_changes = materialize(
        changes.select(
            "change_id", *LINES.key, "op", "commit_no", "arrived_at"
        ).distinct()
    )
    running_max_exprs = {
        "stored_commit_no": "commit_no",
        "deleted_at": "IF(op = 'd', commit_no, NULL)",
    }
    reason_sql = """
        CASE
            WHEN op <> 'd' AND commit_no <= stored_commit_no AND deleted_at = stored_commit_no THEN 'tombstone'
            WHEN commit_no < stored_commit_no THEN 'stale'
        END AS reason"""
    return (
        running(
            distinct_changes,
            ["arrived_at", "change_id"],
            LINES.key,
            maxima=running_max_exprs,
        )
        .selectExpr(
            "change_id", *LINES.key, "op", "commit_no", "stored_commit_no", reason_sql
        )
        .filter("reason IS NOT NULL")
    )


def cdc_parent_fanout(
    spark: SparkSession, source: str, commit_no: int = SNAPSHOT_COMMIT
) -> DataFrame:
    """Count the documents that depend on each changed order, customer, employee, product and category."""
    # Map each parent table to its key column in the change log and to its foreign key in the joined order lines.
    parent_keys = {rel.parent: rel.parent_columns[0] for rel in RELATIONSHIPS}
    foreign_keys = {
        rel.parent: f"{rel.child}.{rel.columns[0]}" for rel in RELATIONSHIPS
    }

    parent_key_cases = " ".join(
        f"WHEN {REPLICAS[table].is_change} THEN string({key})"
        for table, key in parent_keys.items()
    )
    changes = (
        load(spark, source, "change_log")
        .filter(f"commit_no > {commit_no}")
        .selectExpr(
            "source_table", f"CASE {parent_key_cases} END AS parent_key", "change_id"
        )
        .filter("parent_key IS NOT NULL")
        .groupBy("source_table", "parent_key")
        .agg(expr("count(DISTINCT change_id) AS change_count"))
    )
    parents = join_order_lines(spark, source).selectExpr(
        *(f"{column} AS {table}" for table, column in foreign_keys.items())
    )
    source_table_cases = " ".join(
        f"WHEN {table} IS NOT NULL THEN {sql_literal(table)}" for table in foreign_keys
    )
    document_counts = (
        parents.groupingSets([[table] for table in foreign_keys], *foreign_keys)
        .count()
        .selectExpr(
            f"CASE {source_table_cases} END AS source_table",
            f"coalesce({', '.join(f'string({table})' for table in foreign_keys)}) AS parent_key",
            "count AS document_count",
        )
    )
    return changes.join(document_counts, ["source_table", "parent_key"], "left").fillna(
        {"document_count": 0}
    )
