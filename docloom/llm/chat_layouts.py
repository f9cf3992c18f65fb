"""Normalize chat data from different layouts to a single schema: ``conv_id``, ``turn``, ``role`` and ``text``.

The layout of a table or record is detected from a fingerprint of its nested field paths, such as ``messages[].role``.
The fingerprint selects a declarative mapping, so supporting a new layout only requires an entry in ``LAYOUTS``.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    exists,
    from_json,
    get_json_object,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType


@dataclass(frozen=True)
class TurnRowLayout:
    """Layout with one record per turn and an explicit turn number."""

    turn: str
    role: str
    text: str

    @property
    def paths(self) -> set[str]:
        return {self.turn, self.role, self.text}

    fields = paths

    def turns(self, record: Column) -> Column:
        return array(
            _turn_struct(
                _get_nested_field(record, self.turn),
                _get_nested_field(record, self.role),
                _get_nested_field(record, self.text),
            )
        )


@dataclass(frozen=True)
class MessageListLayout:
    """Layout in which each record contains a list of messages.

    If ``part_text`` is set, message content may also be a list of parts, whose ``part_text`` is joined by newlines.
    """

    messages: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)
    part_text: str | None = None

    @property
    def fields(self) -> set[str]:
        return {f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"}

    @property
    def paths(self) -> set[str]:
        text_path = f"{self.messages}[].{self.text}"
        return self.fields - {text_path} | {
            f"{text_path}[].{self.part_text}" if self.part_text else text_path
        }

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column, index: Column) -> Column:
            role = _get_nested_field(message, self.role)
            text = _get_nested_field(message, self.text)
            mapped_role = coalesce(
                *(when(role == old, new) for old, new in self.role_names.items()), role
            )
            return _turn_struct(
                index, mapped_role, self._joined(text) if self.part_text else text
            )

        return transform(_get_nested_field(record, self.messages), to_turn)

    def _joined(self, content: Column) -> Column:
        # Normalize both typed arrays and unparsed JSON arrays to a JSON string.
        content_json = get_json_object(
            to_json(struct(content.alias("content"))), "$.content"
        )
        parts = from_json(
            content_json, ArrayType(_schema_from_paths([self.part_text]))
        )[self.part_text]
        is_list = content_json.startswith("[") & exists(parts, isnotnull)
        return when(is_list, array_join(parts, "\n")).otherwise(content_json)


@dataclass(frozen=True)
class NamedFieldsLayout:
    """Layout with one exchange per record. Each role's fields are joined as paragraphs; empty turns are dropped."""

    fields_by_role: Mapping[str, Sequence[str]]

    @property
    def paths(self) -> set[str]:
        return {path for paths in self.fields_by_role.values() for path in paths}

    fields = paths

    def turns(self, record: Column) -> Column:
        def concat_fields(paths: Sequence[str]) -> Column:
            return concat_ws(
                "\n\n",
                *(
                    nullif(_get_nested_field(record, path).cast("string"), lit(""))
                    for path in paths
                ),
            )

        roles = enumerate(self.fields_by_role.items())
        turns = array(
            *(
                _turn_struct(lit(index), lit(role), concat_fields(paths))
                for index, (role, paths) in roles
            )
        )
        return F.filter(turns, lambda turn: turn["text"] != "")


# Each layout defines ``paths`` for detection, ``fields`` for parsing, and ``turns`` to extract a record's turns.
type Layout = TurnRowLayout | MessageListLayout | NamedFieldsLayout

# Ordered by precedence: if the data matches several layouts, the first is used.
LAYOUTS: tuple[Layout, ...] = (
    TurnRowLayout("turn", "role", "text"),
    MessageListLayout("messages", "role", "content", part_text="text"),
    MessageListLayout("messages", "role", "content"),
    MessageListLayout(
        "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
    ),
    NamedFieldsLayout({"user": ["instruction", "input"], "assistant": ["output"]}),
    NamedFieldsLayout({"user": ["instruction", "context"], "assistant": ["response"]}),
    NamedFieldsLayout({"user": ["instruction"], "assistant": ["output"]}),
    NamedFieldsLayout(
        {"system": ["system"], "user": ["prompt"], "assistant": ["completion"]}
    ),
    NamedFieldsLayout({"user": ["prompt"], "assistant": ["completion"]}),
    NamedFieldsLayout({"user": ["prompt"], "assistant": ["response"]}),
    NamedFieldsLayout({"user": ["question"], "assistant": ["answer"]}),
)


def fingerprint(paths: Iterable[str]) -> str:
    """Hash a set of field paths, independent of field order and data types."""
    return hashlib.sha256(json.dumps(sorted(set(paths))).encode()).hexdigest()[:16]


class LayoutIndex:
    """Maps schema fingerprints to layout indices. Schemas with extra fields are resolved once and cached."""

    def __init__(self, layouts: Sequence[Layout]):
        self._paths = [layout.paths for layout in layouts]
        self._numbers = {
            fingerprint(paths): index
            for index, paths in reversed(list(enumerate(self._paths)))
        }

    def find(self, paths: set[str]) -> tuple[str, int | None]:
        schema_hash = fingerprint(paths)
        if schema_hash not in self._numbers:
            self._numbers[schema_hash] = next(
                (
                    index
                    for index, required in enumerate(self._paths)
                    if required <= paths
                ),
                None,
            )
        return schema_hash, self._numbers[schema_hash]


def extract_table_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Extract turns from a typed table with a ``conv_id``, ignoring extra columns. Raises if no layout matches."""
    paths = set(_schema_paths(records.schema))
    schema_hash, layout_id = LayoutIndex(layouts).find(paths)
    if layout_id is None:
        raise ValueError(
            f"no chat layout for fingerprint {schema_hash}: {', '.join(sorted(paths))}"
        )
    nested = records.select("conv_id", struct("*").alias("record"))
    return nested.select("conv_id", inline(layouts[layout_id].turns(col("record"))))


def extract_json_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> tuple[DataFrame, DataFrame]:
    """Extract turns from rows of ``conv_id`` and ``record``, a JSON string whose layout may vary by row.

    Returns the turns and the unmatched rows (including null and malformed records) with their ``fingerprint``.
    """
    layout_index = LayoutIndex(layouts)

    def detect_layouts(texts: pa.Array) -> pa.Array:
        matches = [layout_index.find(_record_paths(text)) for text in texts.to_pylist()]
        return pa.array(
            matches, pa.struct({"fingerprint": pa.string(), "layout": pa.int32()})
        )

    layout_match = arrow_udf(detect_layouts, "fingerprint string, layout int")("record")
    classified = records.select(
        "conv_id", "record", layout_match.alias("shape")
    ).select("conv_id", "record", "shape.*")
    turns_by_layout = (
        when(
            col("layout") == layout_id,
            layout.turns(from_json("record", _schema_from_paths(layout.fields))),
        )
        for layout_id, layout in enumerate(layouts)
    )
    return classified.select(
        "conv_id", inline(coalesce(*turns_by_layout))
    ), classified.filter("layout IS NULL").drop("layout")


def _turn_struct(turn_number: Column, role: Column, text: Column) -> Column:
    return struct(
        turn_number.try_cast("long").alias("turn"),
        role.cast("string").alias("role"),
        text.cast("string").alias("text"),
    )


def _get_nested_field(record: Column, path: str) -> Column:
    for name in path.split("."):
        record = record[name.removesuffix("[]")]
    return record


def _schema_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        for struct_field in data_type:
            yield from _schema_paths(
                struct_field.dataType, f"{path}.{struct_field.name}"
            )
    elif isinstance(data_type, ArrayType):
        yield from _schema_paths(data_type.elementType, f"{path}[]")
    else:
        yield path.removeprefix(".")


def _value_paths(value: Any, path: str = "") -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _value_paths(child, f"{path}.{name}")
    elif isinstance(value, list):
        for child in value:
            yield from _value_paths(child, f"{path}[]")
    else:
        yield path.removeprefix(".")


def _record_paths(text: str | None) -> set[str]:
    try:
        return set(_value_paths(json.loads(text or "{}")))
    except (ValueError, RecursionError):
        return set()


def _schema_from_paths(paths: Iterable[str]) -> DataType:
    """Build a schema containing exactly these field paths, with string-typed leaf fields."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in sorted(filter(None, paths)):
        name, _, rest = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(rest)
    fields = [
        StructField(
            name.removesuffix("[]"),
            (
                ArrayType(_schema_from_paths(subpaths))
                if name.endswith("[]")
                else _schema_from_paths(subpaths)
            ),
        )
        for name, subpaths in subpaths_by_field.items()
    ]
    return StructType(fields) if fields else StringType()
