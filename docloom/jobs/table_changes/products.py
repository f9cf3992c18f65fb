"""Jobs that apply the product feed to the products table using standard database write modes.

Each write job publishes the full updated table to ``output``, records the changed row counts in the commit, and
leaves the source unmodified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docloom.domain.tables import load
from docloom.jobs.table_changes.publishing import write_changed_table
from docloom.operators import changes
from docloom.operators.changes import OUTCOME
from docloom.sources.store import Store

NEW_PRODUCT_COLUMNS = ("product_name", "supplier_id", "category_id", "unit_price")
NEW_PRODUCT_DEFAULTS = {
    "units_in_stock": 0,
    "units_on_order": 0,
    "reorder_level": 0,
    "discontinued": "0",
}
PRICE_AND_STOCK_COLUMNS = ("unit_price", "units_in_stock")

_OVERVIEW_COLUMNS = (
    "product_id",
    "product_name",
    "unit_price",
    "units_in_stock",
    "description",
    OUTCOME,
)


def snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """List the products that the feed adds, changes or removes, with the columns that differ."""
    products, feed = _load_tables(spark, source)
    diff = changes.diff_tables(products, feed, ["product_id"], "feed_no")
    return diff.select("product_id", "change_kind", "changed_columns")


def snapshot_diff_apply(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the feed as a full snapshot: delete missing products, update changed ones and insert new ones."""
    products, feed = _load_tables(spark, source)
    merged = changes.apply_snapshot(products, feed, ["product_id"], "feed_no")
    return _publish_products(Store(spark, output), products, merged).select(
        *_OVERVIEW_COLUMNS
    )


def update_from_entities(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    exclude: Sequence[str] = ("product_name",),
) -> DataFrame:
    """Update existing products from their latest feed record, except for the columns in ``exclude``."""
    products, feed = _load_tables(spark, source)
    merged = changes.update_from(
        products, feed, ["product_id"], "feed_no", exclude=exclude
    )
    return _publish_products(Store(spark, output), products, merged).select(
        *_OVERVIEW_COLUMNS
    )


def upsert_update_columns(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    columns: Sequence[str] = PRICE_AND_STOCK_COLUMNS,
) -> DataFrame:
    """Upsert the feed, updating only ``columns`` for existing products."""
    products, feed = _load_tables(spark, source)
    merged = changes.upsert(products, feed, ["product_id"], "feed_no", columns)
    return _publish_products(Store(spark, output), products, merged).select(
        *_OVERVIEW_COLUMNS
    )


def upsert_do_nothing(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert new products from their first feed record and leave existing products unchanged."""
    products, feed = _load_tables(spark, source)
    merged = changes.upsert(
        products, feed, ["product_id"], "feed_no", update_columns=()
    )
    return _publish_products(Store(spark, output), products, merged).select(
        *_OVERVIEW_COLUMNS
    )


def insert_or_replace(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert new products and fully replace existing ones, clearing any columns missing from the feed."""
    products, feed = _load_tables(spark, source)
    merged = changes.insert_or_replace(products, feed, ["product_id"], "feed_no")
    return _publish_products(Store(spark, output), products, merged).select(
        *_OVERVIEW_COLUMNS
    )


def upsert_null_safe_unique(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert on name and supplier instead of ID, using null-safe equality. Inserted rows are not assigned an ID."""
    products, feed = _load_tables(spark, source)
    merge_keys = ["product_name", "supplier_id"]
    valid_feed = feed.filter("product_name IS NOT NULL").select(
        "feed_no", *merge_keys, *PRICE_AND_STOCK_COLUMNS
    )
    merged = changes.upsert(
        products,
        valid_feed,
        merge_keys,
        "feed_no",
        PRICE_AND_STOCK_COLUMNS,
        nulls_match=True,
    )
    return _publish_products(Store(spark, output), products, merged).select(
        "product_id", *merge_keys, *PRICE_AND_STOCK_COLUMNS, OUTCOME
    )


def insert_generated_ids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert feed records that have no ID, assigning sequential IDs in feed order, and return the inserted rows.

    Records without a product name are invalid and are written to the ``unnamed`` table.
    """
    products, feed = _load_tables(spark, source)
    new_records = feed.filter("product_id IS NULL")
    valid_records = (
        new_records.filter("product_name IS NOT NULL")
        .select("feed_no", *NEW_PRODUCT_COLUMNS)
        .distinct()
    )
    records_with_ids = changes.with_generated_ids(
        products, valid_records, "product_id", ["feed_no"]
    )
    merged = changes.insert(
        products, records_with_ids, defaults=NEW_PRODUCT_DEFAULTS, returning=["feed_no"]
    )
    with Store(spark, output).publish() as draft:
        draft.write("unnamed", new_records.filter("product_name IS NULL").distinct())
        stored = write_changed_table(draft, "products", products, merged)
    inserted = stored.filter(f"{OUTCOME} = 'inserted'")
    return inserted.select(
        "feed_no",
        "product_id",
        "product_name",
        "unit_price",
        "units_in_stock",
        "discontinued",
    )


def _load_tables(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, source, "products"), load(spark, source, "product_feed")


def _publish_products(
    store: Store, products: DataFrame, merged: DataFrame
) -> DataFrame:
    with store.publish() as draft:
        return write_changed_table(draft, "products", products, merged)
