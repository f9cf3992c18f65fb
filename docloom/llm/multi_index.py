"""Exact Hamming-radius search over binary codes using multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index hashing" (2014).
"""

import numpy as np

from docloom.llm.batches import concat_ranges


class MultiIndex:
    """An index of binary codes (rows of 64-bit words), split into substrings with one hash table per substring.

    If two codes differ in at most ``tables * s + t`` bits, then either one of the first ``t + 1`` substrings differs in
    at most ``s`` bits, or one of the others differs in fewer. Increasing the radius by one bit therefore probes one
    more Hamming ring in a single table, and all radii share one probe sequence.

    The tables are stored as ``rows`` (row indexes sorted by bucket) and ``sizes`` (bucket sizes). Both are built from
    ``codes`` unless provided.
    """

    def __init__(
        self,
        codes: np.ndarray,
        rows: np.ndarray | None = None,
        sizes: np.ndarray | None = None,
    ):
        self.words = np.ascontiguousarray(codes.T)
        self.bits = 64 * codes.shape[1]
        # Aim for a few codes per bucket to balance the cost of probes against the cost of false positives.
        self._width = int(np.clip(len(codes).bit_length() - 3, 4, 16))
        self.tables = -(-self.bits // self._width)

        if rows is None:
            bucket_ids = self.entries(codes).ravel()
            rows = np.argsort(bucket_ids, kind="stable") // self.tables
            sizes = np.bincount(bucket_ids, minlength=self.tables << self._width)
        # Probing is random access, so use the smallest dtype that fits to reduce cache misses.
        self.rows, self.sizes, self._starts = (
            values.astype(np.min_scalar_type(-int(values.max()) - 1))
            for values in (rows, sizes, np.cumsum(sizes) - sizes)
        )

        masks = np.arange(2**self._width)
        self._rings = [
            masks[np.bitwise_count(masks) == num_flips]
            for num_flips in range(self._width + 1)
        ]

    def entries(self, codes: np.ndarray) -> np.ndarray:
        """Return the bucket id for each code and table. Buckets are numbered globally across all tables."""
        bits = np.unpackbits(
            codes.view(np.uint8), axis=1, count=self.tables * self._width
        )
        substrings = (1 << np.arange(self._width)) @ bits.reshape(
            len(codes), self._width, self.tables
        )
        return np.arange(self.tables) << self._width | substrings

    def probe(
        self, bucket_ids: np.ndarray, previous_radii: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return the candidate pairs found by expanding the search from ``previous_radii`` to ``radii``.

        Pairs are encoded as ``query * len(codes) + row`` and may contain duplicates.
        """
        candidates = [np.zeros(0, np.intp)]
        for num_flips in range(
            (previous_radii.min() + 1) // self.tables, radii.max() // self.tables + 1
        ):
            ring_radii = num_flips * self.tables + np.arange(self.tables)
            queries, tables = np.nonzero(
                (previous_radii[:, None] < ring_radii) & (ring_radii <= radii[:, None])
            )
            probed_buckets = bucket_ids[queries, tables, None] ^ self._rings[num_flips]
            sizes = self.sizes.take(probed_buckets)
            rows = self.rows.take(
                concat_ranges(self._starts.take(probed_buckets).ravel(), sizes.ravel())
            )
            candidates.append(
                np.repeat(queries * self.words.shape[1], sizes.sum(axis=1)) + rows
            )
        return np.concatenate(candidates)


class HammingSearch:
    """A batched radius search whose radii can be increased incrementally without probing any bucket twice."""

    def __init__(self, index: MultiIndex, codes: np.ndarray):
        self.radii = np.full(len(codes), -1)
        self.is_touched = np.zeros((len(codes), index.words.shape[1]), bool)
        self._index = index
        self._words = np.ascontiguousarray(codes.T)
        self._entries = index.entries(codes)
        self._distances = np.full(self.is_touched.shape, index.bits + 1, np.int16)

    def widen(self, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand the search to ``radii`` and return the query and row indexes of matches beyond the previous radii."""
        was_touched = self.is_touched.copy()
        num_codes = self.is_touched.shape[1]
        self.is_touched.ravel()[
            self._index.probe(self._entries, self.radii, radii)
        ] = True
        new_pairs = np.flatnonzero(self.is_touched ^ was_touched)
        queries, rows = np.divmod(new_pairs, num_codes)
        word_distances = np.bitwise_count(
            self._index.words.take(rows, axis=1) ^ self._words.take(queries, axis=1)
        )
        self._distances.ravel()[new_pairs] = word_distances.sum(axis=0, dtype=np.int16)
        inner_radii, outer_radii = (
            bounds.astype(np.int16)[:, None] for bounds in (self.radii, radii)
        )
        self.radii = radii
        return np.divmod(
            np.flatnonzero(
                (self._distances > inner_radii) & (self._distances <= outer_radii)
            ),
            num_codes,
        )
