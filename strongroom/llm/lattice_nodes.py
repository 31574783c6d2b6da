"""Lattice nodes: the offsets in a word where a piece can start or end.

BPE is guaranteed to merge two adjacent characters if their merge outranks every piece that ends with the first and
its left neighbour or starts with the second and its right neighbour. The node between them can then be pruned, which
removes about half of the lattice's edges.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, length, lit, sequence

from strongroom.llm.piece_model import PieceModel
from strongroom.llm.tasks import lengths_to_offsets

_CODE_POINT_BITS = 21
_NO_MERGE_RANK = np.iinfo(np.int64).max


def lattice_nodes(word: Column, model: PieceModel) -> Column:
    """Return a non-empty word's nodes as character offsets, ascending from 0 to its length. Only BPE prunes nodes."""
    if not model.is_bpe:
        return sequence(lit(0), length(word))
    known_pairs, pair_ranks = _pair_ranks(model)

    @arrow_udf("array<short>")
    def find_nodes(words: pa.Array) -> pa.Array:
        # Append a separator to each word so that every offset, including the last, maps to the character after it.
        sizes = pc.utf8_length(words).to_numpy() + 1
        word_bounds = lengths_to_offsets(sizes)
        code_points = np.frombuffer(
            " ".join([*words.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        pairs = np.roll(code_points, 1) << _CODE_POINT_BITS | code_points
        pairs[word_bounds[:-1]] = pairs[word_bounds[1:] - 1] = _NO_MERGE_RANK
        pair_idx = np.searchsorted(known_pairs, pairs)
        exact_rank, prefix_rank, suffix_rank = pair_ranks[
            np.where(known_pairs[pair_idx] == pairs, pair_idx, -1)
        ].T
        positions = np.flatnonzero(
            exact_rank >= np.minimum(np.roll(suffix_rank, 1), np.roll(prefix_rank, -1))
        )
        offsets = positions - np.repeat(word_bounds[:-1], sizes)[positions]
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, word_bounds), offsets.astype(np.int16)
        )

    return find_nodes(word)


def _pair_ranks(model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted character pairs and each pair's best merge rank as a whole piece, a prefix and a suffix.

    The last row is a sentinel for all other pairs.
    """
    best_ranks = defaultdict(
        lambda: [_NO_MERGE_RANK] * 3, {_NO_MERGE_RANK: [_NO_MERGE_RANK] * 3}
    )
    for piece, rank in model.merge_ranks().items():
        for match_type, part in enumerate((piece, piece[:2], piece[-2:])):
            if len(part) == 2:
                ranks = best_ranks[ord(part[0]) << _CODE_POINT_BITS | ord(part[1])]
                ranks[match_type] = min(ranks[match_type], rank)
    pairs = sorted(best_ranks)
    return np.array(pairs), np.array([best_ranks[pair] for pair in pairs])
