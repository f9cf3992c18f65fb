"""Tests for extracting validation rules from table DDL and enforcing them on load."""

import json

import pytest

from docloom.domain.tables import load
from docloom.jobs.quality.harvested import (
    RULE_PATTERNS,
    harvested_rule_load,
    quarantine_review,
)
from docloom.operators.frames import constant_rows
from docloom.operators.harvest import (
    CheckPattern,
    LoadError,
    extract_rules,
    validate_and_load,
    reprocess_quarantine,
)
from docloom.sources.store import Draft
from tests.compare import assert_same_rows, read_table_rows

# Plain Python reference implementation of each column's CHECK constraint.
VALUE_CONSTRAINTS = {
    "order_details": {
        "discount": lambda n: 0 <= n <= 1,
        "quantity": lambda n: n > 0,
        "unit_price": lambda n: n >= 0,
    },
    "products": dict.fromkeys(
        ("unit_price", "reorder_level", "units_in_stock", "units_on_order"),
        lambda n: n >= 0,
    ),
}


def test_extract_rules_requires_check_keyword_column_and_pattern_on_same_line():
    ddl = """CREATE TABLE stock ([quantity] INT DEFAULT 1>(0),
        CHECK ([unit_price]>=(0) AND [units_in_stock]>=(0)),
        check ([discount]<=(1)),
        CHECK ([discount] <= (1)),
        CHECK ([Quantity]>(0)),
        CHECK ([quantity]
            >(0)),
        CHECK ([reorder_level]>=(0)),
        CONSTRAINT again CHECK ([unit_price]>=(0)))"""
    columns = {
        "stock": ["quantity", "unit_price", "units_in_stock", "discount"],
        "other": ["unit_price"],
    }
    extracted = extract_rules(
        {"stock": ddl, "other": ""}, list(map(CheckPattern.of, RULE_PATTERNS)), columns
    )
    assert [
        (column_rule.table, column_rule.column, column_rule.rule.name, line.line_no)
        for column_rule, line in extracted.rules.items()
    ] == [
        ("stock", "unit_price", "non_negative", 2),
        ("stock", "units_in_stock", "non_negative", 2),
    ]
    assert [line.line_no for line in extracted.unmatched] == [4, 5, 6, 8]
    with pytest.raises(ValueError, match="needs a condition"):
        CheckPattern.of({"column": "a", "text": "b", "rule": "unheard_of"})


def test_each_row_is_loaded_or_quarantined_once_with_all_violations(
    spark, any_source, store
):
    harvested_rule_load(spark, any_source, store.root.location)
    for table, constraints in VALUE_CONSTRAINTS.items():
        rows = read_table_rows(any_source, table)
        violations = [
            [
                name
                for name in constraints
                if row[name] is not None and not constraints[name](row[name])
            ]
            for row in rows
        ]
        valid_rows = [
            row for row, failed_columns in zip(rows, violations) if not failed_columns
        ]
        assert_same_rows(load(spark, store.root.location, table), valid_rows)
        quarantine_df = store.read(f"{table}_quarantine").selectExpr(
            "* EXCEPT (broken_rules)", "broken_rules.column_name"
        )
        assert_same_rows(
            quarantine_df,
            [
                row | {"column_name": failed_columns}
                for row, failed_columns in zip(rows, violations)
                if failed_columns
            ],
        )
    extracted_rules = (
        store.read("harvested_rules").select("table_name", "column_name").collect()
    )
    assert sorted(extracted_rules) == sorted(
        (table, name)
        for table in VALUE_CONSTRAINTS
        for name in VALUE_CONSTRAINTS[table]
    )
    assert store.read("unmatched_checks").collect() == [
        ("products", 5, "CHECK ([discontinued] IN ('0','1'))")
    ]


def test_reads_definitions_and_patterns_from_files(spark, odd_source, store, tmp_path):
    files = {
        "definitions_file": {
            "products": "CHECK ([discontinued] IN ('0','1'))",
            "employees": "no constraints",
        },
        "patterns_file": [
            {
                "column": "discontinued",
                "text": "'0','1'",
                "rule": "flag",
                "condition": "{value} < '2'",
            }
        ],
    }
    for name, content in files.items():
        (tmp_path / name).write_text(json.dumps(content))
    violations_df = harvested_rule_load(
        spark,
        odd_source,
        store.root.location,
        *(str(tmp_path / name) for name in files),
    )
    invalid_ids = [
        row["product_id"]
        for row in read_table_rows(odd_source, "products")
        if row["discontinued"] == "Y"
    ]
    assert sorted(violations_df.collect()) == sorted(
        ("products", str(key), "discontinued", "flag", None) for key in invalid_ids
    )
    assert store.read("employees").count() == len(
        read_table_rows(odd_source, "employees")
    )


def test_load_with_missing_rows_is_not_published(spark, odd_source, store, monkeypatch):
    original_write_split = Draft.write_split
    monkeypatch.setattr(
        Draft,
        "write_split",
        lambda draft, df, *args: original_write_split(draft, df.limit(5), *args),
    )
    with pytest.raises(LoadError):
        harvested_rule_load(spark, odd_source, store.root.location)
    assert store.current().number == 0


def test_reprocess_quarantine_applies_corrections_without_rewriting_valid_rows(
    spark, store
):
    stock_df = constant_rows(
        spark,
        [(key, 1 - key, "note") for key in range(5)],
        "id long, quantity long, note string",
    )
    extracted = extract_rules(
        {"stock": "CHECK (quantity>(0))"},
        [CheckPattern.of(RULE_PATTERNS[1])],
        {"stock": stock_df.columns},
    )
    validate_and_load(draft := store.begin(), {"stock": stock_df}, extracted)
    (valid_part,) = draft.parts("stock")
    correction_rows = [
        (0, -9, False),
        (1, 7, False),
        (2, -8, False),
        (3, None, True),
        (9, 1, False),
    ]
    corrections_df = constant_rows(
        spark, correction_rows, "id long, quantity int, deleted boolean"
    )
    outcomes_df = reprocess_quarantine(
        draft, "stock", ["id"], corrections_df, extracted
    )
    assert [row.outcome for row in sorted(outcomes_df.collect())] == [
        "released",
        "held",
        "withdrawn",
        "held",
    ]
    assert sorted(draft.read("stock").collect()) == [
        (0, 1, "note"),
        (1, 7, "note"),
    ] and valid_part in draft.parts("stock")
    quarantine_df = draft.read("stock_quarantine").select(
        "id", "broken_rules.bad_value"
    )
    assert sorted(quarantine_df.collect()) == [(2, ["-8"]), (4, ["-3"])]


def test_quarantine_review_reconciles_row_counts_and_is_idempotent(
    spark, larger_source, store
):
    for run_id in ("first", "second"):
        quarantine_review(spark, larger_source, store.root.location, run_id=run_id)
    entries = {
        (entry.run_id, entry.table_name): entry
        for entry in store.read("ledger").collect()
    }
    for table in VALUE_CONSTRAINTS:
        first = entries["first", table]
        second = entries["second", table]
        assert (second.released, second.withdrawn, second.held) == (0, 0, first.held)
        assert store.read(table).count() + first.held + first.withdrawn == len(
            read_table_rows(larger_source, table)
        )
    assert sum(entry.released for entry in entries.values()) > 0
