"""Incremental document refresh by diffing two product snapshots, for sources without a change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from docloom.domain.orders import LINE_ID_SQL, ORDER_LINES
from docloom.domain.tables import load, load_tables
from docloom.operators.changes import diff_tables
from docloom.operators.frames import latest_per_key
from docloom.sources.bulk_writer import (
    action_line,
    index_entry,
    stage_entries,
    write_chunks,
)
from docloom.sources.store import Store

FEED_COMMIT = 6_000_000_000

_CHECKPOINT = "products"
_SERVING_COLUMNS = ("product_id", "product_name", "category_id")


def snapshot_delta_operations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    commit_no: int = FEED_COMMIT,
) -> DataFrame:
    """Emit versioned upserts for documents changed by the product feed, and tombstones for those it removes.

    Products are diffed first, so only the lines of changed products are joined. The feed is checkpointed
    in the same commit as the operations, so rerunning with the same feed emits nothing.
    """
    tables = load_tables(spark, source)
    feed = (
        load(spark, source, "product_feed")
        .select("feed_no", *_SERVING_COLUMNS)
        .filter("product_id IS NOT NULL")
    )
    category_names = tables["categories"].select("category_id", "category_name")

    with Store(spark, output).publish(commit_no=commit_no) as draft:
        previous_snapshot = (
            draft.read(_CHECKPOINT)
            if draft.parts(_CHECKPOINT)
            else tables["products"].select(*_SERVING_COLUMNS)
        )
        changed_products = diff_tables(
            previous_snapshot.join(category_names, "category_id", "left"),
            feed.join(category_names, "category_id", "left"),
            ["product_id"],
            "feed_no",
            compare=["product_name", "category_name"],
        ).selectExpr(
            "product_id",
            "new.product_name",
            "new.category_id",
            "change_kind = 'removed' AS removed",
        )

        version = f"{commit_no}L"
        tombstone = action_line("delete", ORDER_LINES.alias, LINE_ID_SQL, version)
        operations = ORDER_LINES.join(tables | {"products": changed_products}).select(
            *(f"{ORDER_LINES.root}.{name}" for name in ORDER_LINES.key),
            expr(f"{LINE_ID_SQL} AS id"),
            expr("IF(removed, 'tombstone', 'upsert') AS op"),
            expr(f"{version} AS commit_no"),
            "products.product_name",
            "categories.category_name",
            when(col("removed"), tombstone)
            .otherwise(index_entry(ORDER_LINES, version))
            .alias("entry"),
        )
        written = write_chunks(
            draft.files, ORDER_LINES, stage_entries(operations)
        ).entries
        draft.write(
            _CHECKPOINT, latest_per_key(feed, ["product_id"], "feed_no").drop("feed_no")
        )
    return written.select("id", "op", "commit_no", "product_name", "category_name")
