"""Load a SentencePiece model file into the lookup tables used for lattice segmentation."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2 as schema

# Each merge is packed into one sort key. From high to low bits: its rank, its start offset in the word, and the bits
# that ``_get_merge_sequence`` uses to order cascading merges. A token key sorts after all merges and holds the token
# id in its low bits. The start offset has eight bits, which limits the word length.
MAX_WORD_LENGTH = 255
ID_BITS = 24
START_SHIFT = 34
TOKEN_FLAG = 1 << 62
_RANK_SHIFT = 42
_MAX_PIECE_LENGTH = 64
# Scale factor for storing log probabilities as fixed-point integers.
_COST_SCALE = 1 << 32
# SentencePiece's unigram penalty for an unknown character, added to the cost of the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

_Piece = schema.ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """A lossless BPE or unigram model, with byte fallback and no normalisation. Pieces use literal spaces."""

    is_bpe: bool
    adds_space: bool
    ids: dict[str, int]
    scores: dict[str, float]
    first_byte_id: int
    surfaces: list[bytes]
    # The serialised model with ``add_dummy_prefix`` disabled, so text fragments are encoded without a leading space.
    for_fragments: bytes

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        model = schema.ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if (
            trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
            or not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or any(
                piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED)
                for piece in model.pieces
            )
        ):
            raise ValueError(
                f"{path} is not a lossless BPE or unigram model without user-defined pieces"
            )
        if (
            len(model.pieces) >= TOKEN_FLAG >> _RANK_SHIFT
            or trainer.max_sentencepiece_length > _MAX_PIECE_LENGTH
        ):
            raise ValueError(
                f"{path} has over a million pieces, or pieces of over {_MAX_PIECE_LENGTH} characters"
            )
        surfaces = [_decode_piece(piece, trainer.unk_surface) for piece in model.pieces]
        ids = {
            surfaces[i].decode(): i
            for i, piece in enumerate(model.pieces)
            if piece.type == _Piece.NORMAL
        }
        adds_space, normalizer.add_dummy_prefix = normalizer.add_dummy_prefix, False
        return cls(
            is_bpe=trainer.model_type == trainer.BPE,
            adds_space=adds_space,
            ids=ids,
            scores={
                piece: model.pieces[piece_id].score for piece, piece_id in ids.items()
            },
            first_byte_id=next(
                piece_id
                for piece_id, piece in enumerate(model.pieces)
                if piece.type == _Piece.BYTE
            ),
            surfaces=surfaces,
            for_fragments=model.SerializeToString(),
        )

    @property
    def longest_piece(self) -> int:
        return max(map(len, self.ids))

    @property
    def unknown_cost(self) -> int:
        return round(_COST_SCALE * (_UNKNOWN_PENALTY - min(self.scores.values())))

    def merge_ranks(self) -> dict[str, int]:
        """Return each piece's BPE merge rank. Lower ranks merge first, and equal scores share a rank."""
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted(set(self.scores.values()), reverse=True)
            )
        }
        return {piece: rank_by_score[score] for piece, score in self.scores.items()}

    def piece_table(self) -> pa.Table:
        """Return each ``piece`` with its ``keys``: its negative log probability or BPE merges, then its token key."""
        if self.is_bpe:
            ranks = self.merge_ranks()
            costs = {
                piece: merges
                for piece in ranks
                if (merges := _get_merge_sequence(piece, ranks)) is not None
            }
        else:
            costs = {
                piece: [round(-score * _COST_SCALE)]
                for piece, score in self.scores.items()
            }
        keys = [[*cost, TOKEN_FLAG + self.ids[piece]] for piece, cost in costs.items()]
        return pa.table({"piece": list(costs), "keys": keys})

    def word_breaks(self) -> np.ndarray:
        """Return a mask of the byte pairs that no piece or character spans, indexed by ``256 * first + second``."""
        breaks = np.ones((256, 256), bool)
        breaks[:, 0x80:0xC0] = False
        # 0xFF never occurs in UTF-8, so it is a safe delimiter between pieces.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ids), np.uint8
        )
        breaks[piece_bytes[:-1], piece_bytes[1:]] = False
        return breaks.ravel()


def _decode_piece(piece: _Piece, unk_surface: str) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    special_surfaces = {_Piece.CONTROL: "", _Piece.UNKNOWN: unk_surface}
    return special_surfaces.get(piece.type, piece.piece.replace("▁", " ")).encode()


def _get_merge_sequence(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the ordered keys of the BPE merges that build a piece from its characters, or None if it is unreachable.

    A merge with higher priority than the merge that enabled it cascades: it is applied immediately afterwards. Its
    key reuses the high bits of the triggering merge. The low bits hold its step in the cascade, followed by its own
    rank and start offset, which break ties between merges at the same step.
    """
    symbols = list(piece)
    merges = []
    trigger = (-1, 0)
    step = 0
    while len(symbols) > 1:
        pairs = [
            left + right for left, right in zip(symbols, symbols[1:], strict=False)
        ]
        candidates = [
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return None
        rank, index = min(candidates)
        start = sum(map(len, symbols[:index]))
        trigger, step = (
            ((rank, start), 0) if (rank, start) > trigger else (trigger, step + 1)
        )
        cascade_bits = step << 28 | rank << 8 | start - trigger[1] + _MAX_PIECE_LENGTH
        merges.append(
            trigger[0] << _RANK_SHIFT | trigger[1] << START_SHIFT | cascade_bits
        )
        symbols[index : index + 2] = [pairs[index]]
    return merges
