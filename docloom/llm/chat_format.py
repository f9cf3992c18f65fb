r"""Format conversations as training text with a loss mask, and parse that text back into turns.

A turn consists of ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline. In roles and texts,
``\`` is escaped as ``\\`` and ``<|`` as ``<\|``, so message content cannot inject turn delimiters.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    replace,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_chats(
    turns: DataFrame,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 128,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    Concatenating a conversation's parts in ``part`` order gives its full text. Each part has at most
    ``turns_per_part`` turns, and each such range of turn numbers is a separate window partition. Loss spans cover
    only the text of ``trained_roles``; ``start`` and ``end`` are code point offsets within the part.

    Null roles and texts are treated as empty strings, and text is never truncated. Turns with a null turn number
    sort last. Turns with duplicate numbers are all kept, ordered by role and then by the SHA-1 of their text. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored. Empty input produces empty output.
    """
    normalized = turns.select("conv_id", "turn", "role", "text").fillna(
        {"role": "", "text": ""}
    )
    bucketed = normalized.selectExpr("*", f"turn DIV {turns_per_part} AS turn_range")
    position = expr(
        "row_number() OVER (PARTITION BY conv_id, turn_range ORDER BY turn, role, sha1(text)) - 1"
    )
    parts = (
        bucketed.withColumn("place", position)
        .groupBy(
            "conv_id", "turn_range", expr(f"place DIV {turns_per_part} AS overflow")
        )
        .agg(expr("sort_array(collect_list(struct(place, role, text))) AS turns"))
        .withColumn(
            "part",
            expr("struct(turn_range IS NULL AS is_unnumbered, turn_range, overflow)"),
        )
    )

    def render_turn(turn: Column) -> Column:
        role = replace(_escape_text(turn["role"]), lit("\n"), lit(r"\n"))
        return struct(
            concat(lit(TURN_START), role, lit("\n")).alias("head"),
            _escape_text(turn["text"]).alias("body"),
            turn["role"].isin(*trained_roles).alias("is_trained"),
        )

    def add_span(spans: Column, turn: Column) -> Column:
        turn_offset = coalesce(
            try_element_at(spans, lit(-1))["end"] + len(TURN_END), lit(0)
        )
        start = turn_offset + length(turn["head"])
        return array_append(
            spans,
            struct(start.alias("start"), (start + length(turn["body"])).alias("end")),
        )

    text = array_join(
        transform(
            "turns", lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
        ),
        "",
    )
    spans = aggregate(
        "turns", array().cast("array<struct<start long, end long>>"), add_span
    )
    loss_spans = F.filter(spans, lambda _, index: col("turns")[index]["is_trained"])
    rendered = parts.withColumn("turns", transform("turns", render_turn))
    return rendered.select(
        "conv_id", "part", text.alias("text"), loss_spans.alias("loss_spans")
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse formatted text into the original, unescaped ``(role, text)`` pairs."""
    return [
        (unescape_text(role), unescape_text(body)) for role, body in _TURN.findall(text)
    ]


def unescape_text(text: str) -> str:
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def compute_chat_digests(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums of :func:`format_chats` output to validate against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. Partial SHA-256 hashes can't be merged, so a
    conversation's parts are streamed through the hash in order rather than collected in memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            _digest_conversation(conv_id, group)
            for conv_id, group in groupby(parts, lambda part: part["conv_id"])
        )
        return (
            pa.RecordBatch.from_pylist(list(batch_rows), schema)
            for batch_rows in batched(rows, 1000)
        )

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.select("conv_id", "text", "loss_spans").mapInArrow(
        digest_partition, _DIGEST_SCHEMA
    )


def _escape_text(text: Column) -> Column:
    return replace(replace(text, lit("\\"), lit("\\\\")), lit("<|"), lit("<\\|"))


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns = parse_turns(part["text"])
        loss_text = "".join(
            unescape_text(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        row["n_turns"] += len(turns)
        row["loss_chars"] += len(loss_text)
        row["formatted_chars"] += len(part["text"])
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
