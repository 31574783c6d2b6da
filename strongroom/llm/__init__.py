"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. ``jobs`` applies each operator to the tables in a data directory.
"""

from strongroom.llm.hamming_search import nearest_codes, sign_code
from strongroom.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from strongroom.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from strongroom.llm.packing import fill_batches, plan_batches
from strongroom.llm.piece_model import PieceModel
from strongroom.llm.pieces import decode_pieces, encode_pieces
from strongroom.llm.pii import find_pii, fit_pii_model, redact_pii
from strongroom.llm.pii_examples import planted_examples
from strongroom.llm.quality import drop_low_quality, fit_quality_rules, judge_quality
from strongroom.llm.sharding import assign_shards, write_shards
from strongroom.llm.toxicity import fit_toxicity_model, score_toxicity
from strongroom.llm.url_filter import UrlFilter
from strongroom.llm.vocabularies import BytePairTokenizer

__all__ = [
    "BytePairTokenizer",
    "MinHash",
    "PieceModel",
    "UrlFilter",
    "assign_shards",
    "decode_pieces",
    "drop_low_quality",
    "drop_near_duplicates",
    "drop_unidentified",
    "encode_pieces",
    "fill_batches",
    "find_pii",
    "fit_language_model",
    "fit_pii_model",
    "fit_quality_rules",
    "fit_toxicity_model",
    "identify_language",
    "judge_quality",
    "near_duplicate_groups",
    "nearest_codes",
    "plan_batches",
    "planted_examples",
    "redact_pii",
    "score_toxicity",
    "sign_code",
    "write_shards",
]
