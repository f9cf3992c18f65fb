"""Explicit schemas for all source tables. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docloom.sources.files import Folder
from docloom.sources.store import Store

_CUSTOMER_STRUCT = "struct<customer_id: string, company_name: string, contact_name: string, country: string>"
_EMPLOYEE_STRUCT = (
    "struct<employee_id: bigint, first_name: string, last_name: string, title: string>"
)
_PRODUCT_STRUCT = (
    "struct<product_id: bigint, product_name: string, category_name: string>"
)

SCHEMAS = {
    "order_details": """
        order_id bigint, product_id bigint, unit_price decimal(10,2), quantity bigint, discount decimal(3,2)""",
    "order_headers": """
        order_id bigint, customer_id string, employee_id bigint, order_date timestamp_ntz,
        required_date timestamp_ntz, shipped_date timestamp_ntz, ship_via int, freight decimal(10,2),
        ship_city string, ship_region string, ship_country string, status_code int""",
    "customer_accounts": """
        customer_id string, company_name string, contact_name string, contact_title string, address string,
        city string, region_name string, postal_code string, country string, phone string, fax string""",
    "products": """
        product_id bigint, product_name string, supplier_id bigint, category_id bigint,
        quantity_per_unit string, unit_price decimal(10,2), units_in_stock bigint, units_on_order bigint,
        reorder_level bigint, discontinued string, description string, catalog_xml string""",
    "employees": """
        employee_id bigint, last_name string, first_name string, title string, birth_date date,
        hire_date date, city string, country string, notes string, reports_to bigint""",
    "categories": """
        category_id bigint, parent_category_id bigint, category_name string, description string,
        picture binary""",
    "change_log": """
        change_id bigint, commit_no bigint, committed_at timestamp_ntz, arrived_at timestamp_ntz,
        source_table string, op string, order_id bigint, product_id bigint, customer_id string,
        employee_id bigint, category_id bigint,
        row_image struct<
            order_date: timestamp_ntz, company_name: string, contact_name: string, country: string,
            first_name: string, last_name: string, title: string, product_name: string,
            category_name: string, unit_price: decimal(10,2), quantity: bigint, discount: decimal(3,2)>""",
    "product_feed": """
        feed_no bigint, product_id bigint, product_name string, supplier_id bigint, category_id bigint,
        quantity_per_unit string, unit_price decimal(10,2), units_in_stock bigint, units_on_order bigint,
        reorder_level int, discontinued string, barcode string, updated_text string""",
    "order_documents": f"""
        order_id bigint, order_date timestamp_ntz, customer {_CUSTOMER_STRUCT}, employee {_EMPLOYEE_STRUCT},
        order_lines array<struct<
            product: {_PRODUCT_STRUCT}, unit_price: decimal(10,2), quantity: bigint, discount: decimal(3,2)>>,
        total_amount decimal(14,2)""",
    "bulk_lines": "file_name string, line_no bigint, line_text string",
    "warehouse_lines": "file_name string, line_no bigint, line_text string, layout string",
    "search_requests": """
        request_id bigint, domain_name string, predicate_json string,
        aggregations array<struct<kind: string, agg_name: string, field_name: string, bucket_limit: int>>""",
}

# Primary keys of the six tables in the order database.
PRIMARY_KEYS = {
    "order_details": ("order_id", "product_id"),
    "order_headers": ("order_id",),
    "customer_accounts": ("customer_id",),
    "products": ("product_id",),
    "employees": ("employee_id",),
    "categories": ("category_id",),
}
ORDER_TABLES = tuple(PRIMARY_KEYS)

# The commit number at which the snapshot of the order database was taken.
SNAPSHOT_COMMIT = 5_000_000_000

MAX_BYTES_PER_BATCH = 256 * 2**30


def load(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table published at ``source`` by another job, falling back to ``<source>/<table>.parquet``."""
    current_version = Store(spark, source).current()
    if table in current_version.tables:
        return current_version.read(table).to(StructType.fromDDL(SCHEMAS[table]))
    return spark.read.schema(SCHEMAS[table]).parquet(f"{source}/{table}.parquet")


def load_tables(
    spark: SparkSession, source: str, tables: Iterable[str] = ORDER_TABLES
) -> dict[str, DataFrame]:
    return {table: load(spark, source, table) for table in tables}


def load_stream(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table as a file stream. A large backlog is split across multiple micro-batches."""
    if not Folder(spark, source).has(f"{table}.parquet"):
        raise FileNotFoundError(f"{source}/{table}.parquet")
    # By default, Spark silently skips late-arriving files that are more than a week older than the newest file.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    # File streams require a directory or a glob. Using a glob lets the path also match a single file.
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(
        f"{source}/{table}.{{parquet}}"
    )
