"""Tests for projections, lineage and the semantic model."""

from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from docloom.domain.orders import ORDER_LINES
from docloom.domain.tables import load_tables
from docloom.jobs.analytics.sales import SALES_MODEL, semantic_metrics
from docloom.jobs.quality.lineage import declared_dependency_audit, lineage_edges
from docloom.jobs.serving.sync import projection_spec_diff
from docloom.operators.frames import constant_rows
from docloom.plans.expressions import column, concat, constant, raw
from docloom.plans.projection import Field, FieldKind, Projection
from docloom.plans.relationships import join_relationships, many_to_one, find_join_path
from tests.compare import assert_same_rows, read_table_rows

names = st.sampled_from(["t.a", "t.b", "t.c"])
expressions = (
    names.map(column)
    | st.integers().map(constant)
    | st.builds(raw, st.just("x"), st.none() | st.sets(names))
)


def with_field(field: Field):
    return replace(ORDER_LINES, fields=(*ORDER_LINES.fields, field))


@given(expressions, expressions, expressions)
def test_lineage_is_associative_and_commutative(a, b, c):
    left = concat(concat(a, b), c)
    right = concat(b, concat(c, a))
    assert (left.grade, left.sources) == (right.grade, right.sources)
    assert left.grade == max(a.grade, b.grade, c.grade)


def test_projection_builds_documents_from_custom_tables(spark):
    projection = Projection(
        name="books",
        alias="books_alias",
        root="books",
        relationships=(many_to_one("books", "authors", "author_id").optional(),),
        key=("isbn",),
        fields=(
            Field("id", FieldKind.KEYWORD, column("books.isbn"), required=True),
            Field("author.fullName", FieldKind.TEXT, column("authors.name")),
            Field(
                "grossPrice",
                FieldKind.DOUBLE,
                raw("books.price * 1.07", depends_on=["books.price"]),
            ),
        ),
    )
    tables = {
        "books": constant_rows(
            spark,
            [(1, 7, 100), (2, 8, None), (3, 9, 0)],
            "isbn int, author_id int, price int",
        ),
        "authors": constant_rows(
            spark, [(7, "Ann"), (8, None)], "author_id int, name string"
        ),
    }
    expected = [
        {"id": "1", "author": {"full_name": "Ann"}, "gross_price": 107.0},
        {"id": "2", "author": {"full_name": None}, "gross_price": None},
        {"id": "3", "author": None, "gross_price": 0.0},
    ]
    assert_same_rows(projection.documents(tables), expected)


def test_spec_hash_is_content_based():
    assert replace(ORDER_LINES).spec_hash == ORDER_LINES.spec_hash
    assert (
        with_field(Field("origin", FieldKind.KEYWORD, constant("web"))).spec_hash
        != ORDER_LINES.spec_hash
    )


@pytest.mark.parametrize("path", ["id", "customer", "id.part"])
def test_conflicting_field_paths_are_rejected(path):
    with pytest.raises(ValueError, match=path):
        with_field(Field(path, FieldKind.TEXT, constant("x")))


def test_dependency_audit_blocks_undeclared_dependencies_and_publishes_valid_spec(
    spark, sample_source, store
):
    declared_dependency_audit(spark, sample_source, store.root.location)
    assert (
        "net_price reads order_details.discount"
        in store.current().properties["blocked"]
    )
    assert not store.current().files.has("mapping.json")

    audit_df = declared_dependency_audit(
        spark, sample_source, store.root.location, ORDER_LINES
    )
    column_count = sum(
        len(table.columns) for table in load_tables(spark, sample_source).values()
    )
    assert audit_df.filter("honest").count() == 2 * column_count - 5
    assert store.current().properties["blocked"] is None and store.current().files.has(
        "mapping.json"
    )


def test_spec_diff_marks_added_field_additive_and_removed_field_breaking(
    spark, sample_source
):
    extended_spec = with_field(
        Field("customer.fax", FieldKind.KEYWORD, column("customer_accounts.fax"))
    )
    (added,) = (
        projection_spec_diff(spark, sample_source, ORDER_LINES, extended_spec)
        .filter("documents > 0")
        .collect()
    )
    (removed,) = (
        projection_spec_diff(spark, sample_source, extended_spec, ORDER_LINES)
        .filter("documents > 0")
        .collect()
    )
    fax_count = (
        extended_spec.documents(load_tables(spark, sample_source))
        .filter("customer.fax IS NOT NULL")
        .count()
    )
    assert tuple(added) == ("customer.fax", "added", "additive", fax_count)
    assert tuple(removed) == ("customer.fax", "removed", "breaking", fax_count)


def test_required_lookup_under_optional_parent_preserves_root_rows(spark):
    tables = {
        "lines": constant_rows(spark, [(1,), (2,), (3,)], "p int"),
        "items": constant_rows(spark, [(1, 10), (2, 20)], "p int, g int"),
        "groups": constant_rows(spark, [(10,)], "g int"),
    }
    relationships = [
        many_to_one("lines", "items", "p").optional(),
        many_to_one("items", "groups", "g", lookup=True),
    ]
    joined_df = join_relationships(tables, "lines", relationships).select(
        "lines.p", "items.g"
    )
    assert dict(joined_df.collect()) == {1: 10, 2: None, 3: None}


@pytest.mark.parametrize(
    ("links", "message"),
    [
        ("ab", "no relationship"),
        ("ab cz", "no relationship"),
        ("ab bz az", "several"),
        ("az za", "cycle"),
        ("az zz", "cycle"),
    ],
)
def test_find_join_path_rejects_missing_ambiguous_or_cyclic_paths(links, message):
    with pytest.raises(ValueError, match=message):
        find_join_path(
            "z",
            "a",
            [many_to_one(child, parent, "key") for child, parent in links.split()],
        )


def test_query_error_lists_all_unknown_metrics_and_dimensions():
    with pytest.raises(
        ValueError, match="unknown metric 'profit'; unknown dimension 'colour'"
    ):
        SALES_MODEL.query({}, ["profit"], ["colour"])


def test_metric_reads_only_required_tables(spark, sample_source):
    revenue_df = semantic_metrics(spark, sample_source, ["total_revenue"], [])
    lines = read_table_rows(sample_source, "order_details")
    assert revenue_df.first()[0] == sum(
        line["unit_price"] * line["quantity"] * (1 - line["discount"]) for line in lines
    )
    assert all("order_details" in path for path in revenue_df.inputFiles())
