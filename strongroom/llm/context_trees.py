"""Byte-level prediction by partial matching (PPM), using escape method C with exclusion and static counts.

A byte n-gram is packed into one integer, with its last byte least significant. A node key is an n-gram prefixed with
a sentinel 1 bit, so n-grams of different lengths get distinct keys, and dropping the lowest byte gives the parent key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from strongroom.llm.tasks import lengths_to_offsets

MAX_ORDER = 6

_WINDOW_BYTES = 3 << 20


def iter_byte_ngrams(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pack each byte of the texts with its ``order`` preceding bytes, one bounded window at a time.

    Yields the n-grams and each text's start offset within them. Texts are left-padded with spaces.
    """
    padding = b" " * order
    stream = np.frombuffer(b"".join(padding + text for text in texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    is_text = np.ones(len(stream), bool)
    is_text[
        (offsets[:-1] + order * np.arange(len(texts)))[:, None] + np.arange(order)
    ] = False
    num_emitted = 0
    for start in range(order, len(stream), _WINDOW_BYTES):
        end = min(start + _WINDOW_BYTES, len(stream))
        ngrams = np.zeros(end - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= stream[start - lag : end - lag]
        ngrams = ngrams[is_text[start:end]]
        yield ngrams, np.clip(offsets - num_emitted, 0, len(ngrams))
        num_emitted += len(ngrams)


def _context_node_key(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Return the node key for the last ``length`` bytes of each n-gram."""
    sentinel_bit = np.int64(1) << 8 * length
    return ngrams & (sentinel_bit - 1) | sentinel_bit


@dataclass(frozen=True)
class ContextTree:
    """Next-byte counts for each context in one language. Arrays are aligned with the sorted ``nodes``."""

    order: int
    nodes: np.ndarray
    counts: np.ndarray
    # Per context: the number of children, their total count, and those bytes' total count in the next shorter context.
    children: np.ndarray
    totals: np.ndarray
    excluded: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, counts: np.ndarray, order: int) -> ContextTree:
        """Build the tree from node counts. ``nodes`` must include every suffix of each node."""
        all_nodes = np.unique(np.concatenate([nodes, nodes >> 8]))
        node_counts = np.zeros(len(all_nodes))
        node_counts[np.searchsorted(all_nodes, nodes)] = counts
        parent_indices = np.searchsorted(all_nodes, nodes >> 8)
        lengths = np.searchsorted(
            np.int64(1) << 8 * np.arange(1, MAX_ORDER + 2), nodes, "right"
        )
        suffix_counts = node_counts[
            np.searchsorted(all_nodes, _context_node_key(nodes, lengths - 1))
        ]
        context_stats = [
            np.bincount(parent_indices, weights, len(all_nodes))
            for weights in (None, counts, suffix_counts)
        ]
        return cls(order, all_nodes, node_counts, *context_stats)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte given its context.

        Backs off from the longest context. A context that has not seen the byte codes an escape, weighted by its number
        of children, and excludes those children from the next context. The final fallback is uniform over unseen bytes.
        """
        probability = np.ones(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(self.order + 1, 0, -1):
            nodes = _context_node_key(ngrams[pending], length)
            context_indices, has_context = self._find(nodes >> 8, self.children)
            node_indices, has_node = self._find(nodes, self.counts)
            weight = np.where(
                has_node, self.counts[node_indices], self.children[context_indices]
            )[has_context]
            context_indices = context_indices[has_context]
            coded = pending[has_context]
            probability[coded] *= weight / (
                self.totals[context_indices]
                - excluded_counts[coded]
                + self.children[context_indices]
            )
            excluded_counts[coded] = self.excluded[context_indices]
            pending = pending[~has_node]
        probability[pending] /= 256 - self.children[0]
        return -np.log2(probability)

    def _find(
        self, nodes: np.ndarray, node_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's index and whether it exists in the tree with a positive value in ``node_counts``."""
        indices = np.minimum(np.searchsorted(self.nodes, nodes), len(self.nodes) - 1)
        return indices, (self.nodes[indices] == nodes) & (node_counts[indices] > 0)
