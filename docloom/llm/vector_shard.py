"""A vector index shard: vectors, their binary codes, and lookup tables for Hamming distance search."""

import io
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from docloom.llm.multi_index import HammingSearch, MultiIndex

_MIN_STEP = 8
_PAIR_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class Shard:
    ids: np.ndarray
    vectors: np.ndarray
    index: MultiIndex

    def packed(self) -> bytes:
        tables = {
            "codes": self.index.words.T,
            "rows": self.index.rows,
            "sizes": self.index.sizes,
        }
        np.savez(buffer := io.BytesIO(), ids=self.ids, vectors=self.vectors, **tables)
        return buffer.getvalue()

    @classmethod
    def unpacked(cls, payload: bytes) -> "Shard":
        arrays = np.load(io.BytesIO(payload))
        index = MultiIndex(arrays["codes"], arrays["rows"], arrays["sizes"])
        return cls(arrays["ids"], arrays["vectors"].astype(float), index)

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        codes: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        num_stddevs: float,
    ) -> list[np.ndarray]:
        """Return query ids, neighbour ids and scores for each query's top ``k`` rows that meet its minimum score."""
        batch_size = max(_PAIR_BATCH_SIZE // len(self.ids), 1)
        batches = (
            slice(start, start + batch_size) for start in range(0, len(ids), batch_size)
        )
        results = (
            self._search(
                ids[batch],
                queries[batch],
                codes[batch],
                min_scores[batch].copy(),
                k,
                num_stddevs,
            )
            for batch in batches
        )
        return list(map(np.concatenate, zip(*results, strict=True)))

    @cached_property
    def _longest(self) -> float:
        return np.linalg.norm(self.vectors, axis=1).max()

    def _search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        codes: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        num_stddevs: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        search = HammingSearch(self.index, codes)
        max_scores = self._longest * np.linalg.norm(queries, axis=1)
        top_queries = np.zeros(0, np.intp)
        top_ids = self.ids[:0]
        top_scores = np.zeros(0)
        while (
            remaining := np.maximum(
                _hamming_radii(min_scores / max_scores, self.index.bits, num_stddevs)
                - search.radii,
                0,
            )
        ).any():
            # Expand gradually: most rows lie at the outer radii, which closer neighbours may let us skip.
            steps = np.minimum(
                remaining, np.clip(remaining // 2, _MIN_STEP, self.index.tables)
            )
            query_indices, rows = search.widen(search.radii + steps)
            candidate_ids = self.ids.take(rows)
            dot_products = np.einsum(
                "rd,rd->r",
                self.vectors.take(rows, axis=0),
                queries.take(query_indices, axis=0),
            )
            is_eligible = (candidate_ids != ids.take(query_indices)) & (
                dot_products >= min_scores.take(query_indices)
            )
            pairs = (
                (top_queries, query_indices),
                (top_ids, candidate_ids),
                (top_scores, dot_products),
            )
            merged = [np.append(old, new[is_eligible]) for old, new in pairs]
            order = np.lexsort((merged[1], -merged[2], merged[0]))
            ranks = np.arange(len(order)) - np.searchsorted(
                merged[0][order], merged[0][order]
            )
            top_queries, top_ids, top_scores = (
                values[order[ranks < k]] for values in merged
            )
            is_kth = ranks[ranks < k] == k - 1
            min_scores[top_queries[is_kth]] = top_scores[is_kth]
        return ids[top_queries], top_ids, top_scores


def _hamming_radii(cosines: np.ndarray, bits: int, num_stddevs: float) -> np.ndarray:
    """Return the Hamming radii that vectors with these cosines rarely exceed, or ``bits`` where the cosine is <= 0."""
    flip_prob = np.arccos(np.where(cosines > 0, np.minimum(cosines, 1), -1)) / np.pi
    return np.minimum(
        np.ceil(
            bits * flip_prob + num_stddevs * np.sqrt(bits * flip_prob * (1 - flip_prob))
        ),
        bits,
    ).astype(int)
