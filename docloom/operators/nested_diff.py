"""Diff nested documents with search index semantics: arrays are compared as multisets, ignoring element order."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from docloom.functions.literals import sql_name

ADDED, REWRITTEN, KEPT, DELETED = OUTCOMES = ("added", "rewritten", "kept", "deleted")

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def canonicalize(value: Column, data_type: DataType) -> Column:
    """Recursively sort arrays and convert maps to sorted entry arrays, innermost first.

    Duplicate elements are preserved. A null array differs from an empty one, and a null struct from a struct of nulls.
    """
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return canonicalize(map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return sort_array(
            transform(value, lambda x: canonicalize(x, element_type))
            if _contains_collections(element_type)
            else value
        )
    if _contains_collections(data_type):
        fields = (
            canonicalize(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    return value


def document_hash(document: Column, schema: StructType) -> Column:
    """Hash a document's canonical JSON. JSON is used because Spark's hash skips nulls and empty arrays."""
    return xxhash64(to_json(canonicalize(document, schema), _LOSSLESS_JSON_OPTIONS))


def changed_paths(old: Column, new: Column, schema: StructType) -> Column:
    """Return the dotted paths of changed fields. Arrays, and structs null on only one side, are reported as a whole."""

    def diff_fields(
        left: Column, right: Column, data_type: DataType, path: str, in_both: Column
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            yield when(in_both & (left.isNull() != right.isNull()), path)
            in_both &= left.isNotNull() & right.isNotNull()
            for field in data_type:
                field_path = f"{path}.{field.name}" if path else field.name
                yield from diff_fields(
                    left[field.name],
                    right[field.name],
                    field.dataType,
                    field_path,
                    in_both,
                )
        else:
            yield when(
                in_both
                & ~canonicalize(left, data_type).eqNullSafe(
                    canonicalize(right, data_type)
                ),
                path,
            )

    return array_compact(array(*diff_fields(old, new, schema, "", lit(True))))


def diff_documents(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``old`` and ``new`` documents, the ``outcome`` and the ``changed`` paths for each key on either side.

    Keys must be unique and non-null. The columns of ``incoming`` are compared; extra columns of ``existing`` are only
    passed through.
    """
    schema = StructType([field for field in incoming.schema if field.name not in key])
    old_df, new_df = (
        df.select(
            *key,
            struct(*(sql_name(name) for name in df.columns if name not in key)).alias(
                side
            ),
        )
        for side, df in (("old", existing), ("new", incoming))
    )
    old_doc, new_doc = (
        struct(*(col(side)[name].alias(name) for name in schema.names))
        for side in ("old", "new")
    )
    outcome = (
        when(isnull("new"), DELETED)
        .when(isnull("old"), ADDED)
        .when(
            canonicalize(old_doc, schema).eqNullSafe(canonicalize(new_doc, schema)),
            KEPT,
        )
        .otherwise(REWRITTEN)
    )
    diff_df = old_df.join(new_df, list(key), "full").withColumn("outcome", outcome)
    return diff_df.withColumn(
        "changed",
        when(col("outcome") == REWRITTEN, changed_paths(old_doc, new_doc, schema)),
    )


def diff_values(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Expand :func:`diff_documents` to one row for each JSON ``value`` added to or removed from a ``path``.

    ``old_copies`` and ``new_copies`` count the value's occurrences at that path in each document. Array elements use
    the path ``list[]``, so only the differing elements of a long array are reported. A null array or struct appears as
    the value ``null`` at its own path. Added and deleted documents report all their values; unchanged ones report none.
    """
    changed_df = diff_documents(existing, incoming, key).filter(col("outcome") != KEPT)
    schema = changed_df.schema["new"].dataType
    flattened_docs = (
        when(isnotnull(side), _flatten_values(col(side), schema, ""))
        for side in ("old", "new")
    )
    return (
        changed_df.select(
            *key, "outcome", posexplode(array(*flattened_docs)).alias("side", "values")
        )
        .select(*key, "outcome", "side", inline("values"))
        .groupBy(*key, "outcome", "path", "value")
        .agg(
            expr("count_if(side = 0) AS old_copies"),
            expr("count_if(side = 1) AS new_copies"),
        )
        .filter("old_copies <> new_copies")
    )


def _flatten_values(value: Column, data_type: DataType, path: str) -> Column:
    """Flatten a nested value into an array of (``path``, ``value``) structs."""

    def build_entry(
        entry_path: str, entry_value: Column, entry_type: DataType
    ) -> Column:
        # to_json doesn't accept scalars, so wrap the value in an array and strip the brackets afterwards.
        json_array = to_json(
            array(canonicalize(entry_value, entry_type)), _LOSSLESS_JSON_OPTIONS
        )
        return struct(
            lit(entry_path).alias("path"),
            regexp_extract(json_array, r"(?s)\[(.*)\]", 1).alias("value"),
        )

    if isinstance(data_type, StructType):
        prefix = f"{path}." if path else ""
        entries = concat(
            *(
                _flatten_values(value[field.name], field.dataType, prefix + field.name)
                for field in data_type
            )
        )
    elif isinstance(data_type, ArrayType):
        entries = transform(
            value, lambda x: build_entry(f"{path}[]", x, data_type.elementType)
        )
    else:
        return array(build_entry(path, value, data_type))
    null_entry = array(struct(lit(path).alias("path"), lit("null").alias("value")))
    return when(value.isNull(), null_entry).otherwise(entries)


def _contains_collections(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_collections(field.dataType) for field in data_type)
    return isinstance(data_type, ArrayType | MapType)
