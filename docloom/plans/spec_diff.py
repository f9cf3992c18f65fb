"""Impact analysis for migrating an index from one projection spec to another."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from docloom.functions.literals import sql_literal
from docloom.operators.frames import summarize
from docloom.plans.projection import Field, ConversionLoss, Projection
from docloom.plans.relationships import join_relationships, find_join_path

WHOLE_DOCUMENT = "*"


def compare_projections(
    old: Projection, new: Projection, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each difference between two specs with its ``impact`` and the number of affected documents.

    Fields are compared on the documents that both specs produce. Two rows with the path ``*`` count added and
    removed documents. Both specs are evaluated on a single DataFrame in which every parent is left-joined.
    """
    if (old.root, old.key) != (new.root, new.key):
        raise ValueError("only projections with the same root and key can be compared")
    optional_rels = dict.fromkeys(
        rel.optional() for rel in (*old.relationships, *new.relationships)
    )
    exists_in_old = _has_document_sql(old)
    exists_in_new = _has_document_sql(new)
    findings = [
        _build_finding(
            WHOLE_DOCUMENT,
            "added",
            "additive",
            f"{exists_in_new} AND NOT {exists_in_old}",
        ),
        _build_finding(
            WHOLE_DOCUMENT,
            "removed",
            "breaking",
            f"{exists_in_old} AND NOT {exists_in_new}",
        ),
    ]
    old_fields, new_fields = (
        {field.path: field for field in spec.fields} for spec in (old, new)
    )
    for path in old_fields | new_fields:
        old_field = old_fields.get(path)
        new_field = new_fields.get(path)
        if old_field != new_field:
            is_affected_sql = f"{exists_in_old} AND {exists_in_new} AND NOT ({_is_unchanged_sql(old_field, new_field)})"
            findings.append(
                _build_finding(
                    path, *classify_field_change(old_field, new_field), is_affected_sql
                )
            )
    return summarize(
        join_relationships(tables, old.root, list(optional_rels)), findings
    )


def classify_field_change(
    old_field: Field | None, new_field: Field | None
) -> tuple[str, str]:
    """Return the kind of change made to a field and its impact on index consumers."""
    if old_field is None:
        return "added", "additive"
    if new_field is None:
        return "removed", "breaking"
    if old_field.kind != new_field.kind:
        return "retyped", "breaking"
    if old_field.loss != new_field.loss and new_field.loss is not ConversionLoss.NONE:
        return "retyped", "lossy"
    if old_field.required and not new_field.required:
        return "relaxed", "breaking"
    if old_field.sql != new_field.sql:
        return "recomputed", "reload"
    return "redescribed", "metadata"


def _is_unchanged_sql(old_field: Field | None, new_field: Field | None) -> str:
    """Build a null-safe SQL equality check of the old and new values. Different kinds are compared as strings."""
    if old_field and new_field and old_field.kind == new_field.kind:
        return f"{old_field.sql} <=> {new_field.sql}"
    return " <=> ".join(
        f"string({field.sql})" if field else "NULL" for field in (old_field, new_field)
    )


def _has_document_sql(projection: Projection) -> str:
    """Build a SQL predicate for root rows that produce a document, meaning all their required parents matched."""
    required_rels = [rel for rel in projection.relationships if rel.required]
    for rel in required_rels:
        if not all(
            upstream.required
            for upstream in find_join_path(
                rel.child, projection.root, projection.relationships
            )
        ):
            raise ValueError(
                f"{rel.parent} is required under an optional parent, which one join can't compare"
            )
    return f"({' AND '.join(rel.is_matched for rel in required_rels) or 'TRUE'})"


def _build_finding(
    path: str, change_kind: str, impact: str, is_affected_sql: str
) -> dict[str, str]:
    return {
        "field_path": sql_literal(path),
        "change_kind": sql_literal(change_kind),
        "impact": sql_literal(impact),
        "documents": f"count_if({is_affected_sql})",
    }
