"""Secret detection using regex rules for known formats and two character-level Markov models for everything else.

One model is trained on random strings, the other on ordinary words and identifiers. A long token is flagged if it is
much more likely under the first. This detects keys from unknown vendors without flagging long identifiers.
"""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
)

from docloom.llm.batches import slice_text_batches
from docloom.llm.corpus import deterministic_sample, select_texts

# Alphabet of keys and identifiers. The space is the start-of-token marker.
_SYMBOLS = " " + string.ascii_letters + string.digits + "+/_=-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_=-]"
_SYMBOL_NUMBERS = np.array([max(_SYMBOLS.find(chr(code)), 0) for code in range(128)])

RANDOM = "random"

# Words that are common in source code identifiers but rare in prose.
_SOURCE_CODE_WORDS = """
    abstract access adapter argument array async attribute backend base batch binary block boolean buffer builder byte
    cache callback channel check child class client column command compare config connection context control convert
    copy count create data debug decimal decode default delete descriptor device dictionary dispatch dynamic element
    enable encoding error event exception execute export expression extension factory field file filter fixed flag float
    format frame function generic get global graph group handler hash header helper http image import index info input
    instance int32 int64 interface invalid item iterator job json key layout length list load local lock logger lookup
    manager map matrix max memory message method model module name network node null number object offset operation
    option output package parameter parser path pool process property provider proxy query queue range reader record
    registry request resource response result runtime schema server service session set size socket source state storage
    stream string struct syntax system table task test thread timeout type unicode unknown update url user utf8 utility
    value vector version view warning widget window worker wrapper writer zone""".split()


@dataclass(frozen=True)
class Rule:
    """Finds leftmost, non-overlapping matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int
    group: int = 0

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span() for match in matches if len(match[self.group]) >= self.shortest
        ]


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)


@dataclass(frozen=True)
class RandomnessModel:
    """A character bigram classifier, where ``log_ratios[a, b]`` is ``log P_random(b | a) - log P_ordinary(b | a)``."""

    log_ratios: np.ndarray

    def score(self, token: str) -> float:
        """Return the mean log-likelihood ratio per character. Positive values indicate a random string."""
        symbol_ids = _SYMBOL_NUMBERS[np.frombuffer(f" {token}".encode(), np.uint8)]
        return float(self.log_ratios[symbol_ids[:-1], symbol_ids[1:]].mean())


def train_randomness_model(
    samples: DataFrame, *, smoothing: float = 0.05
) -> RandomnessModel:
    """Fit both first-order Markov chains on rows of ``token`` and ``is_random``, skipping rows with nulls.

    Each chain is interpolated with a uniform distribution of weight ``smoothing``, so that no single rare bigram
    dominates a token's score. If either class has no samples, the model scores every token 0.
    """
    segments = regexp_extract_all("token", lit(f"{_TOKEN_CHARACTER}{{1,256}}"), 0)
    bigram_counts = (
        samples.select("is_random", explode(segments).alias("run"))
        .dropna()
        .selectExpr(
            "is_random",
            "concat(' ', run) AS run",
            "explode(sequence(1, length(run))) AS place",
        )
        .groupBy("is_random", expr("substring(run, place, 2)"))
        .count()
    )
    counts = np.zeros((2, len(_SYMBOLS), len(_SYMBOLS)))
    for is_random, (prev_char, next_char), count in bigram_counts.collect():
        counts[int(is_random), _SYMBOLS.index(prev_char), _SYMBOLS.index(next_char)] = (
            count
        )
    if not counts.any(axis=(1, 2)).all():
        return RandomnessModel(np.zeros_like(counts[0]))
    # Back off to unigram frequencies when the preceding character has few observations.
    unigram_probs = counts.sum(axis=1, keepdims=True) / counts.sum(
        axis=(1, 2), keepdims=True
    )
    transition_probs = (counts + len(_SYMBOLS) * unigram_probs) / (
        counts.sum(axis=2, keepdims=True) + len(_SYMBOLS)
    )
    ordinary_log_probs, random_log_probs = np.log(
        (1 - smoothing) * transition_probs + smoothing / len(_SYMBOLS)
    )
    return RandomnessModel(random_log_probs - ordinary_log_probs)


def build_training_samples(
    documents: DataFrame, *, sample_size: int = 500
) -> DataFrame:
    """Generate synthetic training rows from up to ``sample_size`` documents, for a corpus with no labelled findings.

    Negative samples are corpus words, alone or joined to the next word in common identifier and path styles, plus an
    equal number of three-word source code identifiers. Positive samples are hashes of the word pairs, encoded in common
    key alphabets.
    """
    word_pattern = lit(r"(?<![A-Za-z0-9+/=])[A-Za-z][a-z]{1,30}(?![A-Za-z0-9+/=])")
    words = deterministic_sample(select_texts(documents), sample_size).select(
        regexp_extract_all("text", word_pattern, 0).alias("word")
    )
    pairs = words.selectExpr("word", "slice(word, 2, size(word)) AS next").selectExpr(
        "inline(arrays_zip(word, next))"
    )
    hashed_pairs = (
        pairs.dropna()
        .distinct()
        .withColumn("digest", expr("sha2(concat(word, ' ', next), 256)"))
    )
    identifier_expr = """elt(1 + pmod(hash(digest), 8),
        word, concat(word, next), concat(word, '_', next), concat(word, '-', next), concat(word, '/', next),
        concat(word, initcap(next)), upper(concat(word, '_', next)), concat(initcap(word), crc32(digest) % 100))"""
    key_expr = """elt(1 + pmod(hash(digest), 6),
        left(digest, 32), upper(left(digest, 32)), encoded, translate(encoded, '+/', '-_'),
        lower(translate(encoded, '+/', '')), upper(translate(encoded, '+/', '')))"""
    code_name_expr = """elt(1 + pmod(hash(digest), 8),
        camel, camel, camel, camel, camel, concat(word, camel), replace(terms, ' ', '_'),
        upper(replace(terms, ' ', '_')))"""
    sampled_terms = (
        lit(_SOURCE_CODE_WORDS)[
            pmod(F.hash("digest", lit(i)), lit(len(_SOURCE_CODE_WORDS)))
        ]
        for i in range(3)
    )
    return (
        hashed_pairs.withColumn("terms", concat_ws(" ", *sampled_terms))
        .selectExpr(
            "*",
            "replace(initcap(terms), ' ') AS camel",
            "left(base64(unhex(digest)), 32) AS encoded",
        )
        .selectExpr(
            f"stack(3, {identifier_expr}, FALSE, {code_name_expr}, FALSE, {key_expr}, TRUE) AS (token, is_random)"
        )
    )


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    *,
    rules: Iterable[Rule] = RULES,
    min_token_length: int = 20,
    min_score: float = 0.4,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end`` structs, for each input row.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start, then by rule order.
    A token that contains a letter, has at least ``min_token_length`` characters and scores at least ``min_score`` is
    reported with kind ``random``, unless rule matches already cover it. Rule patterns must be valid in both Python
    and RE2.

    Texts are scanned in full; null and empty texts have no spans. Rows are scanned independently, regardless of id.
    Other columns are ignored, and empty input produces empty output.
    """
    rules = tuple(rules)
    token_rule = Rule(
        RANDOM, f"{_TOKEN_CHARACTER}{{{min_token_length},}}", min_token_length
    )

    def is_random(token: str) -> bool:
        # Exclude numbers, and separator lines or padding with few distinct characters: neither word-like nor random.
        return (
            re.search("[A-Za-z]", token) is not None
            and len(set(token)) >= 8
            and model.score(token) >= min_score
        )

    def find_spans(text: str) -> list[tuple[str, int, int]]:
        spans = [(rule.kind, *span) for rule in rules for span in rule.spans(text)]
        covered = np.zeros(len(text), bool)
        for _, start, end in spans:
            covered[start:end] = True
        for start, end in token_rule.spans(text):
            if not covered[start:end].all() and is_random(text[start:end]):
                spans.append((RANDOM, start, end))
        return sorted(spans, key=lambda span: span[1])

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combined_pattern = "|".join(
            f"(?:{rule.pattern})" for rule in (*rules, token_rule)
        )
        spans_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        )
        for batch in slice_text_batches(batches, 2**22):
            # Prefilter with a single RE2 pass, which rules out most texts far faster than Python's backtracking engine.
            texts, candidate_mask = (
                batch["text"],
                pc.match_substring_regex(batch["text"], combined_pattern).to_pylist(),
            )
            spans = [
                find_spans(texts[i].as_py()) if is_candidate else []
                for i, is_candidate in enumerate(candidate_mask)
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, spans_type)}
            )

    return select_texts(documents).mapInArrow(
        scan_batches,
        "doc_id long, spans array<struct<kind string, start long, end long>>",
    )
