"""Word shingle sets and their bottom-k sketches."""

from __future__ import annotations

from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    size,
    sort_array,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from strongroom.llm.tasks import distinct, to_list_array

# Fibonacci hashing constant: the odd 64-bit integer closest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's shingles of ``shingle_size`` words.

    A text with fewer words forms one shingle. Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingle_size = max(1, min(shingle_size, len(words)))
    hashes = np.zeros(len(words) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes = (
            hashes + word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return distinct((hashes * _HASH_MULTIPLIER).view(np.int64))


def shingle_set(
    text: Column, shingle_size: int, sketch_size: int | None = None
) -> Column:
    """Return a struct of the shingle set's ``size``, its 128-bit ``digest`` and its ``hashes``.

    If ``sketch_size`` is given, ``hashes`` holds only that many of the smallest values.
    """

    @arrow_udf("size long, digest binary, hashes array<long>")
    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        sizes, digests, sketches = [], [], []
        for value in texts:
            hashes = shingle_hashes(value.as_py() or b"", shingle_size)
            sizes.append(len(hashes))
            digests.append(xxh3_128_digest(hashes.tobytes()))
            sketches.append(hashes[:sketch_size].copy())
        fields = [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            to_list_array(sketches, np.int64),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "digest", "hashes"])

    return compute_shingle_sets(text.cast("binary"))


def estimate_jaccard_similarity(
    left: Column, right: Column, sketch_size: int
) -> Column:
    """Return an unbiased Jaccard similarity estimate: the fraction of the union's sketch found in both sketches."""
    union_sketch = F.slice(sort_array(array_union(left, right)), 1, sketch_size)
    return size(array_intersect(array_intersect(left, right), union_sketch)) / size(
        union_sketch
    )


def lowest_estimate(similarity_pct: int, sketch_size: int, miss_rate: float) -> float:
    """Return an estimate threshold with a false negative rate of at most ``miss_rate`` at ``similarity_pct``."""
    binomial_weights = (
        comb(sketch_size, matches)
        * similarity_pct**matches
        * (100 - similarity_pct) ** (sketch_size - matches)
        for matches in range(sketch_size + 1)
    )
    min_matches = sum(
        total / 100**sketch_size <= miss_rate for total in accumulate(binomial_weights)
    )
    # Subtract half a match so that floating-point rounding cannot affect comparisons with the threshold.
    return (
        min(min_matches - 0.5, similarity_pct * sketch_size / 100 - 0.5) / sketch_size
    )
