"""Inserts, updates, deletes and upserts as functions from a table to its next state.

Parquet rows can't be changed in place, so every function returns the whole new table, with a further column
``outcome`` that says what happened to each row.

Incoming rows count as applied one by one in the order of their ``sequence`` column; those with a null key are
ignored unless nulls match. They are reduced to one row per key first, and the target is only ever the left side
of a join with these, so a small feed doesn't shuffle a large table's contents.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from docloom.functions.literals import literal, sql_literal, sql_name
from docloom.operators.joins import join_summary
from docloom.operators.running import row_numbers
from docloom.operators.sorting import Order
from docloom.sources.scratch import materialize

OUTCOME = "outcome"


def shared_columns(
    target: DataFrame,
    rows: DataFrame,
    include: Collection[str] | None = None,
    exclude: Collection[str] = (),
) -> list[str]:
    """The columns that both tables have, narrowed to ``include`` and less ``exclude``."""
    shared = [name for name in target.columns if name in rows.columns]
    if unknown := (set(include or ()) - set(shared)) | (
        set(exclude) - set(target.columns)
    ):
        raise ValueError(f"unknown columns: {', '.join(sorted(unknown))}")
    return [
        name
        for name in shared
        if (include is None or name in include) and name not in exclude
    ]


def insert(
    target: DataFrame,
    rows: DataFrame,
    *,
    include: Collection[str] | None = None,
    exclude: Collection[str] = (),
    defaults: Mapping[str, Any] | None = None,
    returning: Sequence[str] = (),
) -> DataFrame:
    """Add rows. Columns that aren't taken get their default, or null; ``returning`` carries further ones along."""
    values = {name: sql_literal(value) for name, value in (defaults or {}).items()}
    values |= {
        name: sql_name(name) for name in shared_columns(target, rows, include, exclude)
    }
    inserted = rows.selectExpr(
        *_as_row_of(target, values), f"'inserted' AS {OUTCOME}", *returning
    )
    return _all_kept(target).unionByName(inserted, allowMissingColumns=True)


def with_generated_ids(
    target: DataFrame, rows: DataFrame, id_column: str, order: Order
) -> DataFrame:
    """Give ``rows`` ids that run without gaps, in ``order``, from one above the target's highest."""
    highest = target.selectExpr(f"coalesce(max({sql_name(id_column)}), 0)").scalar()
    numbered = row_numbers(materialize(rows), order, name="_row_no")
    return numbered.withColumn(id_column, highest + col("_row_no")).drop("_row_no")


def update(
    target: DataFrame,
    assignments: Mapping[str, Any],
    *,
    where: Column | None = None,
    all_rows: bool = False,
) -> DataFrame:
    """Set columns, to values or expressions, where a condition is true. ``old_<column>`` keeps what was there."""
    shared_columns(target, target, assignments)
    marked = target.withColumn("_chosen", _chosen_rows(where, all_rows))
    new_values = {
        name: when(
            col("_chosen"), literal(value).cast(target.schema[name].dataType)
        ).otherwise(col(name))
        for name, value in assignments.items()
    }
    old_values = {f"old_{name}": col(name) for name in assignments}
    outcome = {OUTCOME: expr("IF(_chosen, 'updated', 'kept')")}
    return marked.withColumns(new_values | old_values | outcome).drop("_chosen")


def delete(
    target: DataFrame, *, where: Column | None = None, all_rows: bool = False
) -> DataFrame:
    """The rows that remain: those for which the condition is false or unknown."""
    return _all_kept(target.filter(~_chosen_rows(where, all_rows)))


def update_from(
    target: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    sequence: str,
    *,
    include: Collection[str] | None = None,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Overwrite existing rows with whole incoming entities, nulls included. Unknown keys change nothing."""
    values = _from("_last", shared_columns(target, incoming, include, [*key, *exclude]))
    return _overwritten(
        target, _per_key(incoming, key, sequence), key, values, "'updated'"
    )


def upsert(
    target: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    sequence: str,
    update_columns: Collection[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Insert new keys, and on a conflict overwrite only ``update_columns``; with none, conflicts are ignored.

    The key need not be unique in the target: every row that has it is updated.
    """
    changes = _per_key(incoming, key, sequence, nulls_match)
    on_conflict = _from("_last", shared_columns(target, incoming, update_columns))
    on_insert = _from("_first", shared_columns(target, incoming)) | on_conflict
    if on_conflict:
        existing = _overwritten(target, changes, key, on_conflict, "'updated'")
    else:
        existing = _all_kept(target)
    return existing.unionByName(_inserted(target, changes, key, on_insert))


def insert_or_replace(
    target: DataFrame, incoming: DataFrame, key: Sequence[str], sequence: str
) -> DataFrame:
    """Insert new keys, and on a conflict replace the whole row: columns that aren't incoming become null."""
    changes = _per_key(incoming, key, sequence)
    values = dict.fromkeys(target.columns, "NULL") | _from(
        "_last", shared_columns(target, incoming)
    )
    return _overwritten(target, changes, key, values, "'replaced'").unionByName(
        _inserted(target, changes, key, values)
    )


def diff(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    sequence: str,
    *,
    compare: Collection[str] | None = None,
    is_changed: Column | None = None,
) -> DataFrame:
    """The keys whose rows differ, with ``change_kind``, ``changed_columns`` and both rows as ``old`` and ``new``.

    Null equals null. ``is_changed``, a condition on ``old`` and ``new``, replaces the comparison of columns.
    """
    old = existing.selectExpr(*map(sql_name, key), "struct(*) AS old")
    new = _per_key(incoming, key, sequence).selectExpr(
        *map(sql_name, key), "_last AS new"
    )
    differing = ", ".join(
        f"IF(old.{sql_name(name)} <=> new.{sql_name(name)}, '', {sql_literal(name)})"
        for name in shared_columns(existing, incoming, compare, key)
    )
    compared = old.join(new, list(key), "full").selectExpr(
        *map(sql_name, key),
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        f"IF(old IS NULL OR new IS NULL, array(), array_remove(array({differing or "''"}), '')) AS changed_columns",
        "old",
        "new",
    )
    changed = expr("size(changed_columns) > 0") if is_changed is None else is_changed
    return compared.filter(expr("change_kind <> 'changed'") | changed)


def apply_snapshot(
    target: DataFrame, incoming: DataFrame, key: Sequence[str], sequence: str
) -> DataFrame:
    """Bring a table in line with a full listing: absent keys go, differing rows are updated, new keys come."""
    changes = _per_key(incoming, key, sequence)
    values = _from("_last", shared_columns(target, incoming))
    is_same = " AND ".join(
        f"{sql_name(name)} <=> {value}" for name, value in values.items()
    )
    listed = _overwritten(
        target,
        changes,
        key,
        values,
        f"IF({is_same}, 'unchanged', 'updated')",
        how="inner",
    )
    return listed.unionByName(_inserted(target, changes, key, values))


def _chosen_rows(where: Column | None, all_rows: bool) -> Column:
    """Touching every row must be asked for, so that a forgotten condition can't do it."""
    if (where is not None) == all_rows:
        raise ValueError("give either a condition or all_rows=True")
    return lit(True) if all_rows else coalesce(where, lit(False))


def _per_key(
    incoming: DataFrame, key: Sequence[str], sequence: str, nulls_match: bool = False
) -> DataFrame:
    """The ``_first`` and the ``_last`` incoming row of each key."""
    usable = incoming if nulls_match else incoming.dropna(subset=list(key))
    row = f"struct({', '.join(map(sql_name, incoming.columns))})"
    return usable.groupBy(*key).agg(
        expr(f"min_by({row}, {sequence}) AS _first"),
        expr(f"max_by({row}, {sequence}) AS _last"),
        expr("count(1) AS _incoming_rows"),
    )


def _from(row: str, columns: Sequence[str]) -> dict[str, str]:
    return {name: f"{row}.{sql_name(name)}" for name in columns}


def _as_row_of(target: DataFrame, values: Mapping[str, str]) -> list[str]:
    """A select list with the target's columns and types; null where ``values`` has no SQL."""
    return [
        f"CAST({values.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {sql_name(field.name)}"
        for field in target.schema
    ]


def _all_kept(target: DataFrame) -> DataFrame:
    return target.selectExpr("*", f"'kept' AS {OUTCOME}")


def _overwritten(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    values: Mapping[str, str],
    outcome: str,
    how: str = "left",
) -> DataFrame:
    """The target's rows, with the SQL of ``values`` and ``outcome`` applied to those that have a change."""
    row = {name: sql_name(name) for name in target.columns}
    row |= {
        name: f"IF(_incoming_rows IS NULL, {row[name]}, {value})"
        for name, value in values.items()
    }
    return join_summary(target, changes, key, how, nulls_match=True).selectExpr(
        *_as_row_of(target, row),
        f"IF(_incoming_rows IS NULL, 'kept', {outcome}) AS {OUTCOME}",
    )


def _inserted(
    target: DataFrame, changes: DataFrame, key: Sequence[str], values: Mapping[str, str]
) -> DataFrame:
    new = join_summary(
        changes, target.select(*key).distinct(), key, "left_anti", nulls_match=True
    )
    return new.selectExpr(*_as_row_of(target, values), f"'inserted' AS {OUTCOME}")
