"""Multi-index hashing within a single task, based on Norouzi et al., "Fast Search in Hamming Space" (2012)."""

from __future__ import annotations

import math
from functools import cache
from itertools import combinations, product

import numpy as np

from strongroom.llm.tasks import lengths_to_offsets

# Batch size for probes and candidates, which limits how many are held in memory at once.
_AT_A_TIME = 1 << 20


class MultiIndex:
    """An index over binary codes, given as rows of bytes, with one hash table per code segment.

    Each segment has about log2(rows) bits, so each bucket holds about one row.
    """

    def __init__(self, codes: np.ndarray):
        self._words = _to_uint64_words(codes)
        self.bits = 8 * codes.shape[1]
        num_tables = math.ceil(self.bits / (math.log2(len(codes)) + 1))
        self._segments = np.array_split(np.arange(self.bits), num_tables)
        self._tables = [
            (
                np.argsort(keys, kind="stable"),
                lengths_to_offsets(np.bincount(keys, minlength=1 << len(segment))),
            )
            for segment, keys in zip(self._segments, self._keys(codes), strict=True)
        ]
        self.verified = 0

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's ``k`` nearest codes, sorted by distance, then row.

        Each step increases one segment's search radius by one bit. A row still unseen after ``step`` steps differs
        from the query by more than the radius in every segment, and so by at least ``step`` bits. A query can
        therefore stop as soon as its kth distance is below ``step``.
        """
        num_rows = len(self._words)
        # Pack each neighbour as distance * num_rows + row, so that it sorts by distance and then by row.
        top_k = np.full((len(queries), min(k, num_rows)), (self.bits + 1) * num_rows)
        words = _to_uint64_words(queries)
        keys = self._keys(queries)
        pending = np.arange(len(queries))
        for step, (radius, table) in enumerate(
            product(range(self.bits + 1), range(len(self._tables))), 1
        ):
            masks = _bit_flip_masks(len(self._segments[table]), radius)
            for batch in np.array_split(
                pending, len(pending) * len(masks) // _AT_A_TIME + 1
            ):
                probes = (keys[table][batch, None] ^ masks).ravel()
                self._verify(table, probes, np.repeat(batch, len(masks)), words, top_k)
            pending = pending[top_k[pending, -1] // num_rows >= step]
            if not len(pending):
                break
        return np.divmod(top_k, num_rows)

    def _verify(
        self,
        table: int,
        probes: np.ndarray,
        qids: np.ndarray,
        words: np.ndarray,
        top_k: np.ndarray,
    ) -> None:
        """Compute the full Hamming distance to each row in the probed buckets and merge closer rows into ``top_k``."""
        rows_by_key, bucket_starts = self._tables[table]
        sizes = bucket_starts[probes + 1] - bucket_starts[probes]
        offsets = lengths_to_offsets(sizes)
        batch_bounds = np.flatnonzero(np.diff(offsets[:-1] // _AT_A_TIME)) + 1
        for batch in np.split(np.arange(len(probes)), batch_bounds):
            probe_idx = np.repeat(batch, sizes[batch])
            offset_in_bucket = (
                np.arange(len(probe_idx)) + offsets[probe_idx[:1]] - offsets[probe_idx]
            )
            row_idx = rows_by_key[bucket_starts[probes[probe_idx]] + offset_in_bucket]
            query_idx = qids[probe_idx]
            distance = np.bitwise_count(self._words[row_idx] ^ words[query_idx]).sum(
                axis=1, dtype=np.int64
            )
            candidates = distance * len(self._words) + row_idx
            is_closer = candidates < top_k[query_idx, -1]
            _merge_top_k(top_k, query_idx[is_closer], candidates[is_closer])
            self.verified += len(row_idx)

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        return [
            sum(
                (codes[:, bit // 8] >> int(bit % 8) & 1).astype(np.int64) << shift
                for shift, bit in enumerate(segment)
            )
            for segment in self._segments
        ]


def _merge_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, candidates: np.ndarray
) -> None:
    """Merge candidates into each query's sorted row of ``top_k`` in place, skipping any found via another segment."""
    is_new = (top_k[query_idx] != candidates[:, None]).all(axis=1)
    updated_idx = np.unique(query_idx[is_new])
    k = top_k.shape[1]
    query_idx = np.concatenate([query_idx[is_new], np.repeat(updated_idx, k)])
    candidates = np.concatenate([candidates[is_new], top_k[updated_idx].ravel()])
    order = np.lexsort((candidates, query_idx))
    top_k[updated_idx] = candidates[order][
        np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
    ]


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


@cache
def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``radius`` bits set."""
    return np.array(
        [
            sum(bits)
            for bits in combinations([1 << bit for bit in range(width)], radius)
        ],
        np.int64,
    )
