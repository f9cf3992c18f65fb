"""Tokenize documents into chunks of token ids, using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from docloom.llm.batches import (
    byte_lookup_table,
    build_binary_array,
    flatten_binary_array,
    concat_ranges,
    slice_text_batches,
)
from docloom.llm.corpus import select_texts

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 2**23

_ALPHANUMERIC_BYTES = byte_lookup_table((string.ascii_letters + string.digits).encode())
_WORD_END_BYTES = byte_lookup_table(b" \n.,;:!?")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str, *, longest: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result into chunks of at most ``longest`` ids.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Only a document's first chunk can be shorter than ``longest``.

    A null or empty text yields only ``end_id``. Each row is a separate document, even if its id is null or
    duplicated. Other columns are ignored, and empty input yields empty output. The tokenizer file only needs to
    exist on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = FragmentEncoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in slice_text_batches(batches, 2**21):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // longest)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            ends = (
                doc_lengths[doc_indices]
                - (chunk_counts[doc_indices] - 1 - chunk_indices) * longest
            )
            lengths = np.minimum(ends, longest)
            byte_offsets = np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": build_binary_array(ids.view(np.uint8), byte_offsets).cast(
                        pa.binary()
                    ),
                }
            )

    return select_texts(documents).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class FragmentEncoder:
    """A tokenizer wrapper that produces identical ids but caches them for each distinct word.

    A byte-level tokenizer never merges across word boundaries, so texts can be split there and the fragments
    looked up in a cache. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._splits_at_words = _splits_at_words(json.loads(definition))
        self._known = self._known_ids = pa.array([], pa.large_binary())
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._splits_at_words:
            return self._tokenized(texts.to_pylist())
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = build_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_binary_array(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        while self._known.nbytes > REMEMBERED_BYTES:
            # Common words are cached early, so evict the newer half.
            self._known, self._known_ids = (
                cache[: len(cache) // 2] for cache in (self._known, self._known_ids)
            )
        # Probe the batch's fragments with the larger cache, rather than the reverse, to keep the hash table small.
        cache_hits = pc.index_in(self._known, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[cache_hits.drop_null()] = pc.indices_nonzero(
            cache_hits.is_valid()
        )
        uncached = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))

        # Batch fragments because per-call overhead would dominate, then recover their offsets from token lengths.
        ids, _ = self._tokenized(
            list(batched(uncached.cast(pa.large_string()).to_pylist(), 256)),
            is_pretokenized=True,
        )
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            flatten_binary_array(uncached)[1],
            side="right",
        )
        self._known = pa.concat_arrays([self._known, uncached])
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                build_binary_array(ids.view(np.uint8), offsets * ID_TYPE.itemsize),
            ]
        )
        # Growing arrays never fit the freed blocks that the memory pool retains for reuse, so release them.
        pa.default_memory_pool().release_unused()
        return self._known_ids.take(cache_indices)

    def _tokenized(
        self, inputs: list, is_pretokenized: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, np.cumsum([0, *map(len, encodings)])


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets at which the byte-level pre-tokenizer is guaranteed to split."""
    is_boundary = np.zeros(len(data) + 1, bool)
    in_word = _ALPHANUMERIC_BYTES.take(data)
    # A space attaches to the following word, while a newline before a word is a separate fragment.
    line_break = (data[:-1] == ord("\n")) & in_word[1:]
    is_boundary[:-2] = line_break | (data[:-1] == ord(" ")) & in_word[1:]
    is_boundary[1:-1] |= line_break | in_word[:-1] & _WORD_END_BYTES.take(data[1:])
    return is_boundary


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            definition.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", ())
        )
    )
