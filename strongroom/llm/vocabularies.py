"""Vocabulary file lookup and byte-level BPE tokenization as a column expression."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from strongroom.errors import StrongroomError
from strongroom.llm.tasks import to_list_array, prepare_executors

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern for byte-level BPE. Possessive quantifiers avoid a backtracking stack on long runs.
_SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s{1,65536}(?!\S)|\s"""


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``). Only the driver needs access to it."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise StrongroomError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


class BytePairTokenizer:
    """Tokenizer backed by a ``.tiktoken`` rank file. Appends ``end_of_text``, the first unused ID, to every text."""

    def __init__(self, spark: SparkSession, path: str | Path):
        prepare_executors(spark)
        ranks = Path(path).read_bytes()
        self.end_of_text = len(ranks.splitlines())
        self._ranks = spark.sparkContext.broadcast(ranks)

    def ids(self, text: Column) -> Column:
        """Return the token IDs of a non-null text."""
        ranks, eot_id = self._ranks, self.end_of_text

        @arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            return to_list_array(
                [
                    np.append(ids, np.uint32(eot_id))
                    for ids in _encode_texts(texts, ranks.value)
                ],
                np.int32,
            )

        return token_ids(text)

    def count(self, text: Column) -> Column:
        """Return the token count, including ``end_of_text``, without transferring the IDs back to the JVM."""
        ranks = self._ranks

        @arrow_udf("long")
        def token_count(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(ids) + 1 for ids in _encode_texts(texts, ranks.value)], pa.int64()
            )

        return token_count(text)


def _encode_texts(texts: pa.Array, ranks: bytes) -> Iterator[np.ndarray]:
    encoding = _load_encoding(ranks)
    return (
        encoding.encode_to_numpy(text.as_py(), disallowed_special=()) for text in texts
    )


@lru_cache(maxsize=1)
def _load_encoding(ranks: bytes) -> tiktoken.Encoding:
    token_to_rank = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=token_to_rank,
        special_tokens={},
    )
