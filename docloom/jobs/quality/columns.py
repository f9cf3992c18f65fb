"""Column profiling and impact analysis for type and schema changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from docloom.domain.tables import load
from docloom.operators import profiles
from docloom.operators.frames import union_all
from docloom.sources.catalog import read_raw_table

# Per table, the (column, narrower type) pairs that a target system would use.
NARROWING_TYPE_MAPPINGS = {
    "order_details": (
        ("unit_price", "float"),
        ("unit_price", "double"),
        ("discount", "long"),
        ("quantity", "int"),
    ),
    "order_headers": (("order_id", "int"), ("order_date", "date")),
    "products": (("reorder_level", "int"),),
}


def column_profile(
    spark: SparkSession,
    source: str,
    tables: Sequence[str] = ("order_details", "order_headers", "customer_accounts"),
) -> DataFrame:
    """Profile every column for the catalog: counts, null rate, min/max and approximate distinct count."""
    return union_all(
        profiles.profile_table(table, load(spark, source, table)) for table in tables
    )


def type_loss_check(
    spark: SparkSession,
    source: str,
    mappings: Mapping[str, Sequence[tuple[str, str]]] = NARROWING_TYPE_MAPPINGS,
) -> DataFrame:
    """Count the values that would change if columns were cast to narrower types."""
    return union_all(
        profiles.count_lossy_casts(table, load(spark, source, table), casts)
        for table, casts in mappings.items()
    )


def schema_diff(
    spark: SparkSession, source: str, old: str = "products", new: str = "product_feed"
) -> DataFrame:
    """Classify the differences between two stored tables' schemas as additive, lossy or breaking."""
    return profiles.detect_schema_changes(
        read_raw_table(spark, source, old), read_raw_table(spark, source, new).schema
    )
