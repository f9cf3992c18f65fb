"""Many-to-one table relationships and the joins derived from them."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Relationship:
    """A foreign key from ``child`` to ``parent``. If ``required``, child rows with no matching parent are dropped.

    ``lookup`` marks a parent table that doesn't grow with data volume. It affects join order, never the result.
    """

    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    required: bool = True
    lookup: bool = False

    def optional(self) -> "Relationship":
        return replace(self, required=False)

    @property
    def condition(self) -> str:
        key_pairs = zip(self.columns, self.parent_columns, strict=True)
        return " AND ".join(
            f"{self.child}.{child_key} = {self.parent}.{parent_key}"
            for child_key, parent_key in key_pairs
        )

    @property
    def is_matched(self) -> str:
        """A SQL predicate that is true if the left join matched a parent row."""
        return f"{self.parent}.{self.parent_columns[0]} IS NOT NULL"


def many_to_one(
    child: str, parent: str, *columns: str, to: Sequence[str] = (), lookup: bool = False
) -> Relationship:
    """Define a relationship on the join keys ``columns``. Pass ``to`` if the parent's key columns have other names."""
    return Relationship(child, columns, parent, tuple(to) or columns, lookup=lookup)


def join_relationships(
    tables: Mapping[str, DataFrame], root: str, relationships: Sequence[Relationship]
) -> DataFrame:
    """Recursively join ``root`` to its parent tables. Columns are referenced as ``table.column``.

    Non-lookup parents are joined to their own parents first, so the root is shuffled at most once per direct parent.
    Lookup tables are joined last to keep their columns out of shuffles.
    """

    def join_parent(df: DataFrame, rel: Relationship) -> DataFrame:
        return df.join(
            with_parents(rel.parent),
            expr(rel.condition),
            "inner" if rel.required else "left",
        )

    def with_parents(table: str) -> DataFrame:
        parent_rels = (
            rel
            for rel in relationships
            if rel.child == table and rel not in deferred_rels
        )
        return reduce(join_parent, parent_rels, tables[table].alias(table))

    def can_defer(rel: Relationship) -> bool:
        join_path = find_join_path(rel.child, root, relationships)
        preserves_result = not rel.required or all(
            upstream.required for upstream in join_path
        )
        return (
            rel.lookup
            and preserves_result
            and not any(upstream.lookup for upstream in join_path)
        )

    deferred_rels = list(filter(can_defer, relationships))
    return reduce(join_parent, deferred_rels, with_parents(root))


def find_join_path(
    target: str, root: str, relationships: Iterable[Relationship]
) -> list[Relationship]:
    """Return the join path from ``root`` to ``target``. Raise ``ValueError`` if it is missing, ambiguous or cyclic."""
    relationships = list(relationships)
    reachable = {root}
    while (
        frontier := {rel.parent for rel in relationships if rel.child in reachable}
        - reachable
    ):
        reachable |= frontier

    path: list[Relationship] = []
    table = target
    while True:
        incoming_rels = [
            rel
            for rel in relationships
            if rel.parent == table and rel.child in reachable
        ]
        if table == root and not incoming_rels:
            return path
        if not incoming_rels:
            raise ValueError(f"no relationship leads from {root} to {target}")
        if table == root or len(incoming_rels) > 1:
            raise ValueError(
                f"several paths or a cycle lead from {root} to {target}, meeting at {table}"
            )
        path.insert(0, incoming_rels[0])
        table = incoming_rels[0].child
