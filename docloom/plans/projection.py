"""Projection specs that denormalize relational rows into nested documents.

The joins, nested select, strict index mapping, field catalog and lineage are all derived from a single spec, which
keeps them in sync.
"""

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from enum import StrEnum
from functools import cached_property
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame

from docloom.functions.literals import sql_name
from docloom.plans.expressions import Expression
from docloom.plans.relationships import Relationship, join_relationships


class FieldKind(StrEnum):
    """A field's data type in the search index."""

    TEXT = "text"
    KEYWORD = "keyword"
    LONG = "long"
    DOUBLE = "double"
    DATE = "date"
    BOOLEAN = "boolean"


class ConversionLoss(StrEnum):
    """The information that may be lost when converting a value to its index type."""

    NONE = "Lossless"
    PRECISION = "LossyPrecision"
    TIME_ZONE = "LossyTimezone"
    CONTENT = "BlobRef"


SPARK_TYPES = {
    FieldKind.TEXT: "string",
    FieldKind.KEYWORD: "string",
    FieldKind.LONG: "bigint",
    FieldKind.DOUBLE: "double",
    FieldKind.DATE: "timestamp_ntz",
    FieldKind.BOOLEAN: "boolean",
}


@dataclass(frozen=True)
class Field:
    """A leaf field of the document. Dots in ``path`` denote nesting; ``stored_as`` overrides the default Spark type."""

    path: str
    kind: FieldKind
    expression: Expression
    required: bool = False
    loss: ConversionLoss = ConversionLoss.NONE
    stored_as: str | None = None

    @property
    def spark_type(self) -> str:
        return self.stored_as or SPARK_TYPES[self.kind]

    @property
    def sql(self) -> str:
        return f"CAST({self.expression.sql} AS {self.spark_type})"


type Shape = dict[str, Field | Shape]


def nest_fields(fields: Iterable[Field]) -> Shape:
    """Build a nested schema tree from the fields' dotted paths."""
    shape: Shape = {}
    for field in fields:
        *parent_names, leaf_name = field.path.split(".")
        node = shape
        for name in parent_names:
            node = node.setdefault(name, {})
            if isinstance(node, Field):
                raise ValueError(f"{field.path} lies inside the field {node.path}")
        if leaf_name in node:
            raise ValueError(f"{field.path} is declared twice")
        node[leaf_name] = field
    return shape


def leaves(shape: Shape) -> Iterator[Field]:
    """Recursively yield all leaf fields of a schema tree."""
    for node in shape.values():
        yield from [node] if isinstance(node, Field) else leaves(node)


def snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def content_hash(content: Any) -> str:
    """Return a SHA-256 hash of JSON-like content that is stable across processes."""
    return hashlib.sha256(
        json.dumps(content, sort_keys=True, default=sorted).encode()
    ).hexdigest()


@dataclass(frozen=True)
class Projection:
    """A spec that produces one document per ``root`` row with all required parents, served under ``alias``."""

    name: str
    alias: str
    root: str
    relationships: tuple[Relationship, ...]
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    id_field: str = "id"

    def __post_init__(self):
        if not isinstance(self.shape.get(self.id_field), Field):
            raise ValueError(
                f"the projection needs a top-level field {self.id_field!r}"
            )

    @cached_property
    def shape(self) -> Shape:
        return nest_fields(self.fields)

    @cached_property
    def spec_hash(self) -> str:
        return content_hash(asdict(self))

    @property
    def tables(self) -> list[str]:
        return [self.root, *(rel.parent for rel in self.relationships)]

    @property
    def id_sql(self) -> str:
        return self.shape[self.id_field].sql

    def join(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Join the source tables into one flat row per document."""
        return join_relationships(tables, self.root, self.relationships)

    def documents(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the nested documents as a DataFrame with snake_case column names."""
        return self.join(tables).selectExpr(*self.select_list())

    def source_list(self) -> list[str]:
        """Return select expressions that prune a joined row to the needed columns, still named ``table.column``."""
        source_columns = {
            source for field in self.fields for source in field.expression.sources
        }
        source_columns |= {
            f"{rel.parent}.{rel.parent_columns[0]}"
            for rel in self.relationships
            if not rel.required
        }
        columns_by_table = groupby(
            sorted(source_columns), lambda source: source.split(".")[0]
        )
        return [
            f"struct({', '.join(sources)}) AS {table}"
            for table, sources in columns_by_table
        ]

    def select_list(self, rename: Callable[[str], str] = snake_case) -> list[str]:
        """Return select expressions that build a document from a joined row."""
        return self._select_list(self.shape, rename)

    def _select_list(self, shape: Shape, rename: Callable[[str], str]) -> list[str]:
        columns = []
        for name, node in shape.items():
            if isinstance(node, Field):
                sql = node.sql
            else:
                sql = f"struct({', '.join(self._select_list(node, rename))})"
                if parent := self._optional_parent(node):
                    sql = f"IF({parent.is_matched}, {sql}, NULL)"
            columns.append(f"{sql} AS {sql_name(rename(name))}")
        return columns

    def _optional_parent(self, shape: Shape) -> Relationship | None:
        """Find the optional parent that is a struct's only source table. The struct is null if it is unmatched."""
        source_tables = {
            source.split(".")[0]
            for field in leaves(shape)
            for source in field.expression.sources
        }
        return next(
            (
                rel
                for rel in self.relationships
                if not rel.required and source_tables == {rel.parent}
            ),
            None,
        )
