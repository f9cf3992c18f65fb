"""Load source tables, validating them against rules extracted from their CHECK constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from docloom.domain.replicas import LINES
from docloom.domain.tables import PRIMARY_KEYS, SNAPSHOT_COMMIT, load, load_tables
from docloom.functions.literals import sql_literal
from docloom.operators.frames import latest_per_key, union_all
from docloom.operators.harvest import (
    BROKEN_RULES,
    REVIEW_OUTCOMES,
    CheckPattern,
    ExtractedRules,
    extract_rules,
    validate_and_load,
    quarantine_table_name,
    reprocess_quarantine,
)
from docloom.session import map_concurrently
from docloom.sources import ledger
from docloom.sources.files import read_json
from docloom.sources.store import Store, Version

# CHECK constraint DDL per table, as it appears in the source catalog.
CHECK_DEFINITIONS = {
    "order_details": """CHECK ([discount]>=(0) AND [discount]<=(1))
CHECK ([quantity]>(0))
CHECK ([unit_price]>=(0))""",
    "products": """CHECK ([unit_price]>=(0))
CHECK ([reorder_level]>=(0))
CHECK ([units_in_stock]>=(0))
CHECK ([units_on_order]>=(0))
CHECK ([discontinued] IN ('0','1'))""",
}

# Maps a substring of a column's CHECK constraint to a validation rule.
RULE_PATTERNS = (
    {"column": "discount", "text": "<=(1)", "rule": "zero_to_one"},
    {"column": "quantity", "text": ">(0)", "rule": "positive"},
    {"column": "unit_price", "text": ">=(0)", "rule": "non_negative"},
    {"column": "units_in_stock", "text": ">=(0)", "rule": "non_negative"},
    {"column": "units_on_order", "text": ">=(0)", "rule": "non_negative"},
    {"column": "reorder_level", "text": ">=(0)", "rule": "non_negative"},
)


def harvested_rule_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    definitions_file: str | None = None,
    patterns_file: str | None = None,
) -> DataFrame:
    """Extract column rules from the tables' CHECK constraints, then load the tables and quarantine invalid rows.

    The two JSON files override ``CHECK_DEFINITIONS`` and ``RULE_PATTERNS``. Valid rows are written under their
    original table name, so the output can be used as a source. It also contains the quarantine tables, the rules and
    the unenforced CHECK constraints. Returns one row per source row and violated rule, with the value if numeric.
    """
    definitions = (
        read_json(spark, definitions_file) if definitions_file else CHECK_DEFINITIONS
    )
    patterns = read_json(spark, patterns_file) if patterns_file else RULE_PATTERNS
    tables = load_tables(spark, source, definitions)
    with Store(spark, output).publish(
        definitions=definitions, patterns=patterns
    ) as draft:
        validate_and_load(draft, tables, _harvest_load_rules(draft, tables))
    violations = union_all(
        draft.read(quarantine_table_name(table)).selectExpr(
            *_row_identifier_exprs(table, df.columns), f"inline({BROKEN_RULES})"
        )
        for table, df in tables.items()
    )
    return violations.withColumn(
        "bad_value", violations["bad_value"].try_cast("decimal(38,2)")
    )


def quarantine_review(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    after_commit: int = SNAPSHOT_COMMIT,
    run_id: str | None = None,
) -> DataFrame:
    """Release quarantined order lines and products that have been corrected in the source since they were loaded.

    ``output`` is the output of ``harvested_rule_load``, which runs first if needed, and the same rules are reapplied.
    An order line is corrected or deleted by its latest change after ``after_commit``, and a product is corrected by
    its latest feed entry. Corrections missing a required value are ignored. Returns every reviewed row with its outcome
    and the columns that still fail, and records the counts in the ledger. Rerunning with the same corrections
    releases no further rows.
    """
    store = Store(spark, output)
    if "definitions" not in store.current().properties:
        harvested_rule_load(spark, source, store.root.location)
    changes = LINES.changes(load(spark, source, "change_log")).filter(
        col("commit_no") > after_commit
    )
    latest_feed_entries = latest_per_key(
        load(spark, source, "product_feed"), ["product_id"], "feed_no"
    )
    corrections = {
        "order_details": LINES.winners(changes).filter(
            f"deleted OR {' AND '.join(map(_not_null_sql, LINES.columns))}"
        ),
        "products": latest_feed_entries.dropna(
            subset=["product_name", "discontinued"]
        ).withColumn("deleted", lit(False)),
    }
    with store.publish() as draft:
        tables = {table: draft.read(table) for table in draft.properties["definitions"]}
        extracted_rules = _harvest_load_rules(draft, tables)

        def review_table(table: str) -> DataFrame:
            reprocessed = reprocess_quarantine(
                draft, table, PRIMARY_KEYS[table], corrections[table], extracted_rules
            )
            failing_columns_sql = f"sort_array(array_distinct({BROKEN_RULES}.column_name)) AS failing_columns"
            return reprocessed.selectExpr(
                *_row_identifier_exprs(table, reprocessed.columns),
                "outcome",
                failing_columns_sql,
            )

        if not (
            correctable_tables := [table for table in corrections if table in tables]
        ):
            raise LookupError(
                f"{store.root.location} has loaded neither {' nor '.join(corrections)}"
            )
        reviewed = union_all(map_concurrently(spark, review_table, correctable_tables))
        outcome_counts = (
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in REVIEW_OUTCOMES
        )
        ledger.record(
            draft, run_id, reviewed.groupBy("table_name").agg(*outcome_counts)
        )
    return reviewed


def _harvest_load_rules(
    version: Version, tables: Mapping[str, DataFrame]
) -> ExtractedRules:
    """Extract a load's validation rules from the definitions and patterns stored in its commit properties."""
    patterns = list(map(CheckPattern.of, version.properties["patterns"]))
    columns_by_table = {table: df.columns for table, df in tables.items()}
    return extract_rules(version.properties["definitions"], patterns, columns_by_table)


def _not_null_sql(column: str) -> str:
    return f"{column} IS NOT NULL"


def _row_identifier_exprs(table: str, columns: Sequence[str]) -> tuple[str, str]:
    key_columns_sql = ", ".join(PRIMARY_KEYS.get(table, columns[:1]))
    return (
        f"{sql_literal(table)} AS table_name",
        f"concat_ws(':', {key_columns_sql}) AS row_key",
    )
