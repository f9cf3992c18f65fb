"""Queries and reports on products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from docloom.domain.tables import load
from docloom.functions.xml import extract_xml_fields
from docloom.operators.frames import union_all
from docloom.operators.joins import join_summary, skewed_left_join, where_not_in
from docloom.operators.running import RangeBlocks

SHEET_NAMESPACES = {"c": "urn:example:catalog", "w": "urn:example:care"}
SHEET_FIELDS = {
    "summary": "c:Summary/c:p",
    "manufacturer": "c:Manufacturer/c:Name",
    "product_url": "c:Manufacturer/c:ProductURL",
    "warranty_period": "c:Features/w:Warranty/w:WarrantyPeriod",
    "picture_angle": "c:Picture/c:Angle",
    "material": "c:Specifications/Material",
}


def lines_at_feed_price(spark: SparkSession, source: str) -> DataFrame:
    """Left join order lines to the product feed on product ID and unit price."""
    feed = (
        load(spark, source, "product_feed")
        .select("feed_no", "product_id", "unit_price", "barcode")
        .distinct()
    )
    joined = skewed_left_join(
        load(spark, source, "order_details"),
        feed,
        ["product_id", "unit_price"],
        "feed_no",
    )
    return joined.select("order_id", "product_id", "feed_no", "unit_price", "barcode")


def cheaper_alternatives(spark: SparkSession, source: str) -> DataFrame:
    """For each product, count the cheaper available products in its category and find the most expensive of them.

    Uses running aggregates to avoid a self-join. Available products are counted per price and unioned with the product
    rows. Each count sorts after the products of the same price, so only strictly lower prices precede a product.
    """
    products = load(spark, source, "products")
    available_by_price = (
        products.filter(
            "discontinued = '0' AND (units_in_stock > 0 OR units_on_order > 0)"
        )
        .dropna(subset=["category_id", "unit_price"])
        .groupBy("category_id", "unit_price")
        .agg(expr("count(1) AS offered"), expr("min(product_id) AS product_id"))
    )
    product_rows = products.selectExpr(
        "category_id", "unit_price", "0L AS offered", "product_id"
    )
    running_stats = RangeBlocks(
        product_rows, ["unit_price", "offered", "product_id"], ["category_id"]
    ).running(
        product_rows.unionByName(available_by_price),
        sums={"alternatives": "offered"},
        maxima={"nearest": "IF(offered > 0, struct(unit_price, product_id), NULL)"},
    )
    return running_stats.filter("offered = 0").selectExpr(
        "product_id",
        "category_id",
        "unit_price",
        "alternatives",
        "nearest.unit_price AS nearest_price",
        "nearest.product_id AS nearest_product_id",
    )


def products_not_in_feed(spark: SparkSession, source: str) -> DataFrame:
    """Return products missing from the feed using SQL ``NOT IN`` semantics: a null in the subquery yields no rows.

    ``raw_ids`` checks against all product IDs in the feed, ``known_ids`` against the non-null ones, and ``suppliers``
    against the suppliers of the feed's discontinued products.
    """
    products = load(spark, source, "products")
    feed = load(spark, source, "product_feed")
    subqueries = {
        "raw_ids": feed.select("product_id"),
        "known_ids": feed.select("product_id").dropna(),
        "suppliers": feed.filter("discontinued = '1'").select("supplier_id").dropna(),
    }
    return union_all(
        where_not_in(products, subquery.columns[0], subquery).select(
            lit(name).alias("test_name"), "product_id"
        )
        for name, subquery in subqueries.items()
    )


def products_above_average(spark: SparkSession, source: str) -> DataFrame:
    """Return products priced above both the overall mean and their category mean, compared without rounding."""
    priced = load(spark, source, "products").filter("unit_price IS NOT NULL")
    price_totals = expr("struct(sum(unit_price) AS total, count(1) AS products)")
    return (
        join_summary(
            priced,
            priced.groupBy("category_id").agg(price_totals.alias("category")),
            ["category_id"],
        )
        .withColumn("overall", priced.agg(price_totals).scalar())
        .filter(
            "unit_price * overall.products > overall.total AND unit_price * category.products > category.total"
        )
        .selectExpr(
            "product_id",
            "category_id",
            "unit_price",
            "double(overall.total) / overall.products AS overall_avg",
            "double(category.total) / category.products AS category_avg",
        )
    )


def product_catalog_xml(spark: SparkSession, source: str) -> DataFrame:
    """Extract columns from each product's catalog XML. Malformed XML is flagged and yields nulls."""
    xml_fields = extract_xml_fields(
        "catalog_xml", "c:ProductDescription", SHEET_FIELDS, SHEET_NAMESPACES
    )
    products_with_xml = load(spark, source, "products").filter(
        "catalog_xml IS NOT NULL"
    )
    return products_with_xml.select("product_id", xml_fields.alias("sheet")).select(
        "product_id", "sheet.*"
    )
