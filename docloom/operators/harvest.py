"""Extract column validation rules from the CHECK lines of table DDL, and enforce them when loading tables.

The SQL is not parsed. Each pattern maps a column name and a substring on the same line to a rule. Every CHECK line
that matches no pattern is reported, so unenforced constraints stay visible.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, size, struct, when

from docloom.functions.literals import sql_literal, sql_name
from docloom.operators import rules
from docloom.operators.frames import constant_rows, union_all
from docloom.operators.joins import join_summary
from docloom.operators.rules import ColumnRule, Rule
from docloom.session import map_concurrently
from docloom.sources.scratch import materialize
from docloom.sources.store import Draft

BROKEN_RULES = "broken_rules"
RELEASED, HELD, WITHDRAWN = REVIEW_OUTCOMES = ("released", "held", "withdrawn")

# Built-in rules that a pattern can reference by name. As in a CHECK constraint, null passes all of them.
NAMED_RULES = {
    rule.name: Rule(rule.name, rule.condition)
    for rule in (
        rules.NON_NEGATIVE,
        rules.POSITIVE,
        rules.ZERO_TO_ONE,
        rules.NON_BLANK,
        rules.NON_EMPTY_GUID,
    )
}

_VIOLATIONS_TYPE = (
    "array<struct<column_name: string, rule_name: string, bad_value: string>>"
)
_LINE_SCHEMA = "table_name string, line_no int, line_text string"


class LoadError(RuntimeError):
    """Raised when the written row counts don't reconcile with the source row count."""


@dataclass(frozen=True)
class CheckPattern:
    column: str
    text: str
    rule: Rule

    @classmethod
    def of(cls, config: Mapping[str, str]) -> "CheckPattern":
        """Build from ``column``, ``text`` and a ``rule`` name. A custom rule needs a SQL ``condition`` on {value}."""
        name = config["rule"]
        if "condition" not in config and name not in NAMED_RULES:
            raise ValueError(
                f"the rule {name!r} needs a condition; known are {', '.join(NAMED_RULES)}"
            )
        rule = (
            Rule(name, config["condition"])
            if "condition" in config
            else NAMED_RULES[name]
        )
        return cls(config["column"], config["text"], rule)


class CheckLine(NamedTuple):
    table: str
    line_no: int
    text: str


@dataclass(frozen=True)
class ExtractedRules:
    """The extracted rules, each with the first line that matched it, and the CHECK lines that matched no pattern."""

    rules: Mapping[ColumnRule, CheckLine]
    unmatched: Sequence[CheckLine]

    def with_breaches(self, table: str, df: DataFrame) -> DataFrame:
        """Add ``broken_rules``, listing the column, rule name and value (as a string) of each violation in a row."""

        def violation_sql(column_rule: ColumnRule) -> str:
            value = sql_name(column_rule.column)
            entry = f"struct({sql_literal(column_rule.column)}, {sql_literal(column_rule.rule.name)}, string({value}) AS value)"
            return f"IF({column_rule.rule.broken_by(value)}, array({entry}), array())"

        arrays_sql = ", ".join(
            [
                *(violation_sql(rule) for rule in self.rules if rule.table == table),
                "array()",
            ]
        )
        return df.selectExpr(
            "*", f"CAST(concat({arrays_sql}) AS {_VIOLATIONS_TYPE}) AS {BROKEN_RULES}"
        )


def extract_rules(
    definitions: Mapping[str, str],
    patterns: Collection[CheckPattern],
    columns: Mapping[str, Iterable[str]],
) -> ExtractedRules:
    """Extract a rule wherever a DDL line contains ``CHECK``, a pattern's column name and the pattern's text.

    Matching is case- and whitespace-sensitive. ``columns`` lists each table's columns; patterns for other columns
    don't apply to that table.
    """
    extracted, unmatched = {}, []
    for table, definition in definitions.items():
        applicable = [
            pattern for pattern in patterns if pattern.column in columns[table]
        ]
        for line in (
            CheckLine(table, *numbered_line)
            for numbered_line in enumerate(definition.split("\n"), 1)
        ):
            if "CHECK" in line.text:
                matches = [
                    pattern
                    for pattern in applicable
                    if pattern.column in line.text and pattern.text in line.text
                ]
                for pattern in matches:
                    extracted.setdefault(
                        ColumnRule(table, pattern.column, pattern.rule), line
                    )
                if not matches:
                    unmatched.append(line)
    return ExtractedRules(extracted, unmatched)


def quarantine_table_name(table: str) -> str:
    return f"{table}_quarantine"


def validate_and_load(
    draft: Draft, tables: Mapping[str, DataFrame], rule_set: ExtractedRules
) -> None:
    """Split each table into valid and quarantined rows, in one pass and without a shuffle.

    Also writes ``harvested_rules``, ``unmatched_checks`` and ``load_counts`` (computed from the written data) to
    the draft.
    """
    spark = draft.root.spark

    def load_table(table: str) -> tuple[str, int, int, int]:
        checked_df = rule_set.with_breaches(table, tables[table])
        quarantine_table = quarantine_table_name(table)
        destination = f"IF(size({BROKEN_RULES}) = 0, {sql_literal(table)}, {sql_literal(quarantine_table)})"
        draft.write_split(
            checked_df,
            destination,
            {table: tables[table].columns, quarantine_table: checked_df.columns},
        )
        dfs = (tables[table], draft.read(table), draft.read(quarantine_table))
        tagged_df = union_all(df.selectExpr(f"{i} AS side") for i, df in enumerate(dfs))
        source_count, valid_count, quarantined_count = tagged_df.selectExpr(
            *(f"count_if(side = {i})" for i in range(3))
        ).first()
        if valid_count + quarantined_count != source_count:
            raise LoadError(
                f"{table} has {source_count} rows, but {valid_count} passed and {quarantined_count} are quarantined"
            )
        return table, source_count, valid_count, quarantined_count

    counts = map_concurrently(spark, load_table, tables)
    rule_rows = [
        (*line, column_rule.column, column_rule.rule.name)
        for column_rule, line in rule_set.rules.items()
    ]
    reports = {
        "harvested_rules": (
            rule_rows,
            f"{_LINE_SCHEMA}, column_name string, rule_name string",
        ),
        "unmatched_checks": (rule_set.unmatched, _LINE_SCHEMA),
        "load_counts": (
            counts,
            "table_name string, source_rows long, passing_rows long, quarantined_rows long",
        ),
    }
    draft.write_all(
        {
            name: constant_rows(spark, *report).coalesce(1)
            for name, report in reports.items()
        }
    )


def reprocess_quarantine(
    draft: Draft,
    table: str,
    key: Sequence[str],
    corrections: DataFrame,
    rule_set: ExtractedRules,
) -> DataFrame:
    """Correct and revalidate a table's quarantined rows. Rows that already passed are neither read nor rewritten.

    ``corrections`` has one row per key, with new values for some columns and a ``deleted`` flag; corrections for rows
    not in quarantine are ignored. Returns each reprocessed row with its ``outcome``: ``released`` into the table,
    ``withdrawn`` because it was deleted at the source, or ``held``, with its corrected values and their violations.
    """
    quarantined_df = draft.read(quarantine_table_name(table)).drop(BROKEN_RULES)
    updates_df = corrections.select(*key, struct("*").alias("_new"))
    values = {
        field.name: when(isnull("_new"), col(sql_name(field.name))).otherwise(
            col("_new")[field.name].cast(field.dataType)
        )
        for field in quarantined_df.schema
        if field.name in corrections.columns
    }
    checked_df = rule_set.with_breaches(
        table, join_summary(quarantined_df, updates_df, key, "left").withColumns(values)
    )
    outcome = (
        when(col("_new.deleted"), WITHDRAWN)
        .when(size(BROKEN_RULES) == 0, RELEASED)
        .otherwise(HELD)
    )
    reprocessed_df = materialize(checked_df.withColumn("outcome", outcome).drop("_new"))
    released_df = reprocessed_df.filter(col("outcome") == RELEASED).drop(
        "outcome", BROKEN_RULES
    )
    if not released_df.isEmpty():
        draft.append(table, released_df)
    draft.write(
        quarantine_table_name(table),
        reprocessed_df.filter(col("outcome") == HELD).drop("outcome"),
    )
    return reprocessed_df
