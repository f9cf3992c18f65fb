"""Remove near-duplicate lines across the corpus using only built-in DataFrame functions.

Each distinct line gets a MinHash signature of its character shingles. Lines that collide in an LSH band are verified
on their full shingle sets and clustered, and only the first occurrence in each connected component is kept.

The signature is a densified one-permutation MinHash (Shrivastava, "Optimal densification for fast and accurate
minwise hashing", 2017): each shingle is hashed once and contributes only to the bin that its hash selects.
"""

import random
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    col,
    collect_list,
    encode,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from docloom.functions.binding import bind_once
from docloom.functions.literals import sql_name
from docloom.llm.corpus import document_key
from docloom.llm.similarity import (
    Similarity,
    find_shared_buckets,
    cluster_similar_texts,
)
from docloom.llm.union_find import with_roots
from docloom.operators.frames import without_whole_stage_codegen
from docloom.operators.joins import prefilter_by_keys
from docloom.sources.scratch import materialize, working_tables

# UTF-32 is fixed-width, so a shingle can be sliced from any offset in constant time.
_ENCODING, _CHARACTER_BYTES = "UTF-32", 4

# The aggregation does a key lookup and one check per bin for every row, so each row holds several shingles to amortize
# that cost. The count must be a power of two so that a bitwise OR can add a shingle's offset to the row's start.
_SHINGLES_PER_ROW = 4

# Two 64-bit hashes that together form a line's 128-bit key.
_LINE_KEY = ["line_hash", "line_check"]


@dataclass(frozen=True)
class LineMinHash:
    """MinHash LSH over shingles of length ``characters``, with a Jaccard similarity threshold of ``percent`` / 100.

    With the defaults, about 98% of pairs at the threshold collide in a band, as do 99.9% of pairs with similarity 0.9.
    """

    characters: int = 8
    percent: int = 80
    bands: int = 8
    bins_per_band: int = 4

    def shingles(self, line: Column) -> Column:
        """Return the 64-bit hash of every shingle in the line."""

        def hash_shingles(encoded: Column) -> Column:
            return transform(
                self._starts(encoded), lambda start: self._shingle(encoded, start)
            )

        return bind_once(encode(line, _ENCODING), hash_shingles)

    def sign(self, lines: DataFrame) -> DataFrame:
        """Return one row per distinct ``line`` with its key, occurrence count (``copies``) and per-band ``buckets``."""
        num_bins = self.bands * self.bins_per_band
        minima = _compute_bin_minima(self._contenders(lines), num_bins)
        # Densify: fill each empty bin from the others, using a per-bin probe order that is the same for all lines.
        probe_orders = (
            [bin_id, *random.Random(bin_id).sample(range(num_bins), num_bins)]
            for bin_id in range(num_bins)
        )
        densified = [
            f"coalesce({', '.join(f'bin_{bin_id}' for bin_id in order)})"
            for order in probe_orders
        ]
        band_hashes = (
            f"xxhash64({band}, {', '.join(densified[band :: self.bands])})"
            for band in range(self.bands)
        )
        return minima.select(
            *_LINE_KEY,
            "copies",
            without_whole_stage_codegen(f"struct({', '.join(band_hashes)})").alias(
                "buckets"
            ),
        )

    def _contenders(self, lines: DataFrame) -> DataFrame:
        """Explode lines into rows of shingle hashes from offset ``start``. A line's last shingle pads its last row."""
        encoded = col("encoded")
        exploded = (
            lines.select(*_LINE_KEY, encode("line", _ENCODING).alias("encoded"))
            .withColumn("last", self._last_start(encoded))
            .withColumn("start", explode(self._starts(encoded, _SHINGLES_PER_ROW)))
        )
        starts = (
            least(col("start").bitwiseOR(i * _CHARACTER_BYTES), "last")
            for i in range(_SHINGLES_PER_ROW)
        )
        hashes = (
            shiftrightunsigned(self._shingle(encoded, start), 1) for start in starts
        )
        return exploded.select(
            *_LINE_KEY,
            "start",
            *(hash_col.alias(f"hash_{i}") for i, hash_col in enumerate(hashes)),
        )

    def _starts(self, encoded: Column, stride: int = 1) -> Column:
        return sequence(
            lit(1), self._last_start(encoded), lit(stride * _CHARACTER_BYTES)
        )

    def _last_start(self, encoded: Column) -> Column:
        return greatest(
            length(encoded) - self.characters * _CHARACTER_BYTES + 1, lit(1)
        )

    def _shingle(self, encoded: Column, start: Column) -> Column:
        return xxhash64(substring(encoded, start, self.characters * _CHARACTER_BYTES))


def dedup_lines(
    documents: DataFrame,
    method: LineMinHash = LineMinHash(),
    *,
    count_column: str | None = "lines_removed",
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and record the number removed in ``count_column``, if set.

    Text is split on line feeds, and matching is sensitive to case and whitespace. Each connected component keeps its
    first line in the document with the smallest id, nulls last. A line shorter than a shingle only matches exactly.

    Blank lines are always kept, null and empty texts are unchanged, and long lines are compared without truncation.
    Rows with the same id and text are treated as one document and get the same result. All other columns pass through,
    except that an existing ``count_column`` is overwritten. Empty input produces empty output.
    """
    keyed = documents.select(document_key(), struct("*").alias("row"))
    deduped_text = bind_once(split("row.text", "\n"), _remove_duplicate_lines)
    updated_row = col("row").withField(
        "text", when(isnull("repeats"), col("row.text")).otherwise(deduped_text)
    )
    if count_column:
        updated_row = updated_row.withField(
            sql_name(count_column), expr("bigint(coalesce(array_size(repeats), 0))")
        )
    joined = keyed.join(
        find_duplicate_lines(documents, method).hint("shuffle_hash"), "document", "left"
    )
    return joined.select(inline(array(updated_row)))


def find_duplicate_lines(
    documents: DataFrame, method: LineMinHash = LineMinHash()
) -> DataFrame:
    """Return each ``document`` key that has lines to remove, with their zero-based line numbers in ``repeats``."""
    lines = (
        documents.select(document_key(), "text")
        .select("document", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(ltrim("line", lit(string.whitespace)) != "")
        .selectExpr(
            "*", "xxhash64(line) AS line_hash", "xxhash64(1, line) AS line_check"
        )
    )
    with working_tables(documents.sparkSession) as checkpoint:
        nodes = checkpoint(
            method.sign(lines).withColumn("node", monotonically_increasing_id())
        )
        bucket_members = find_shared_buckets(
            nodes.selectExpr("node", "array(buckets.*) AS buckets"), checkpoint
        )
        matched_nodes = checkpoint(
            bucket_members.selectExpr("node", "TRUE AS is_candidate")
            .union(nodes.filter("copies > 1").selectExpr("node", "FALSE"))
            .groupBy("node")
            .agg(bool_or("is_candidate").alias("is_candidate"))
        )
        matched_keys = checkpoint(
            prefilter_by_keys(
                nodes.select("node", *_LINE_KEY), "node", matched_nodes
            ).join(matched_nodes, "node")
        )
        occurrences = checkpoint(
            prefilter_by_keys(lines, "line_hash", matched_keys)
            .join(matched_keys.hint("shuffle_hash"), _LINE_KEY)
            .selectExpr(
                "node",
                "struct(document.doc_id IS NULL AS has_no_id, document, line_no) AS place",
                "IF(is_candidate, line, NULL) AS text",
            )
        )
        texts = checkpoint(occurrences.select("node", "text").dropna().distinct())
        roots = cluster_similar_texts(
            bucket_members,
            texts,
            Similarity(method.shingles, method.percent),
            checkpoint,
        )

        first_position = F.min("place").alias("place")
        retained = (
            with_roots(occurrences.groupBy("node").agg(first_position), roots)
            .groupBy("root")
            .agg(first_position)
        )
        flagged = occurrences.selectExpr("place.*", "FALSE AS stays").union(
            retained.selectExpr("place.*", "TRUE")
        )
        # Repartition first: a document's lines are spread across all tasks, so map-side aggregation would not help.
        repartitioned = flagged.select("document.*", "line_no", "stays").repartition(
            "text_hash", "doc_id"
        )
        line_flags = repartitioned.groupBy("text_hash", "doc_id", "line_no").agg(
            bool_or("stays").alias("stays")
        )
        duplicates = (
            line_flags.filter("NOT stays")
            .groupBy("text_hash", "doc_id")
            .agg(collect_list("line_no").alias("repeats"))
        )
        return materialize(
            duplicates.selectExpr("struct(doc_id, text_hash) AS document", "repeats")
        )


def _compute_bin_minima(shingle_hashes: DataFrame, num_bins: int) -> DataFrame:
    """Return each line's occurrence count (``copies``) and the minimum hash per bin, or null for an empty bin."""
    bin_exprs = {
        f"hash_{i}": f"coalesce(int((hash_{i} >> 32) % {num_bins}), 0)"
        for i in range(_SHINGLES_PER_ROW)
    }

    def build_row_min(name: str) -> str:
        same_bin_hashes = (
            f"IF({bin_expr} = {bin_exprs[name]}, {other}, NULL)"
            for other, bin_expr in bin_exprs.items()
            if other != name
        )
        return f"least({name}, {', '.join(same_bin_hashes)}) AS {name}"

    def build_bin_mask(word: int) -> str:
        bits = (
            f"shiftleft(bigint({bin_expr} >> 6 = {word}), {bin_expr})"
            for bin_expr in bin_exprs.values()
        )
        return f"{' | '.join(bits)} AS entered_{word}"

    def build_bin_min(bin_id: int) -> Column:
        # A row's hashes in the same bin are equal by now, so bitwise AND selects them. Unlike ``least``, it is branchless.
        bin_hash = " & ".join(
            f"IF({bin_expr} = {bin_id}, {name}, -1L)"
            for name, bin_expr in bin_exprs.items()
        )
        is_occupied = f"entered_{bin_id // 64} & shiftleft(1L, {bin_id % 64}) <> 0"
        return expr(f"min({bin_hash}) FILTER (WHERE {is_occupied}) AS bin_{bin_id}")

    mask_words = range((num_bins + 63) // 64)
    return (
        shingle_hashes.selectExpr(
            *_LINE_KEY,
            "start",
            *map(build_row_min, bin_exprs),
            *map(build_bin_mask, mask_words),
        )
        .groupBy(*_LINE_KEY)
        .agg(
            expr("count(1) FILTER (WHERE start = 1) AS copies"),
            *map(build_bin_min, range(num_bins)),
        )
    )


def _remove_duplicate_lines(lines: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "repeats")
    return array_join(transform(retained_indices, lambda i: lines[i]), "\n")
