"""SentencePiece encoding and decoding of whole corpora.

Texts are split into words at boundaries that no piece can span, and each distinct word is segmented once.
The token ids of frequent words are broadcast, and texts are dictionary-encoded as word frequency ranks, which reduces
them to a third of their size. The token ids of rare words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    sort_array,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor

from strongroom.llm.frames import (
    flag_most_frequent,
    setting,
    temp_column_name,
    stored,
    text_or_empty,
)
from strongroom.llm.lattice import segment_words
from strongroom.llm.piece_model import MAX_WORD_LENGTH, PieceModel
from strongroom.llm.tasks import iter_chunks, lengths_to_offsets, prepare_executors
from strongroom.sources.scratch import Checkpoint

_AGG_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)
_WORDS_PER_TASK = 10_000
_LOOKUP_BYTES = 12 << 20
# Intermediate arrays are many times larger than the input ranks or ids, so batches are split into smaller chunks.
_RANK_BYTES_PER_BATCH = _IDS_AT_A_TIME = 1 << 18
# Ranks are encoded as varints of up to three 7-bit digits.
_RANK_SHIFTS = (0, 7, 14)
_ID_LIST_TYPE = pa.list_(pa.int32())


def encode_pieces(
    docs: DataFrame, model: PieceModel, broadcast_words: int = 1_000_000
) -> DataFrame:
    """Replace ``text`` with its SentencePiece token ``ids``. ``broadcast_words`` affects only the query plan.

    Null text yields null ids and empty text yields an empty array. Texts are never truncated. Unsplittable runs of
    over 255 bytes fall back to the SentencePiece library, because the lattice fold would take quadratic time on them.
    All rows, including duplicates, and all other columns are preserved, but an existing ``ids`` column is overwritten.
    Ties between unigram paths of equal cost are broken by the lowest ids. Empty input produces empty output.
    """
    if broadcast_words >= 128 << _RANK_SHIFTS[-1]:
        raise ValueError("at most two million words can be broadcast")
    spark = docs.sparkSession
    breaks = model.word_breaks()
    prepare_executors(spark)
    text = replace(text_or_empty(), lit("▁"), lit(" "))
    if model.adds_space:
        text = when(col("text") != "", concat(lit(" "), text)).otherwise("")

    lexicon = _build_lexicon(docs.select(text), model, broadcast_words)
    frequent = (
        lexicon.rows.where("frequent")
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    words_bc, word_ids_bc = (
        spark.sparkContext.broadcast(frequent[name].combine_chunks())
        for name in ("word", "ids")
    )

    row_id_col = temp_column_name()
    ranks_col = temp_column_name()
    rare_ids_col = temp_column_name()
    word_ranks = when(
        col("text").isNotNull(), _lookup_word_ranks(text, breaks, words_bc)
    )
    ordered_ids = sort_array(collect_list(struct("place", "ids")))["ids"]
    # Ranks and ids have few repeated sequences but are highly skewed, so only an entropy-coding codec compresses them.
    with setting(spark, "spark.sql.parquet.compression.codec", "zstd"):
        ranks_df = stored(
            docs.withColumns(
                {ranks_col: word_ranks, row_id_col: monotonically_increasing_id()}
            ).drop("text")
        ).rows
        rare_words_df = ranks_df.select(
            row_id_col, posexplode(col(ranks_col).rare).alias("place", "word")
        )
        joined_df = rare_words_df.join(
            lexicon.rows.where(~col("frequent")), "word"
        ).repartition(row_id_col)
        rare_ids_df = stored(
            joined_df.groupBy(row_id_col).agg(ordered_ids.alias(rare_ids_col))
        ).rows
    lexicon.release()

    ids = _assemble_token_ids(col(ranks_col).ranks, col(rare_ids_col), word_ids_bc)
    return (
        ranks_df.join(rare_ids_df, row_id_col, "left")
        .withColumn("ids", ids)
        .drop(row_id_col, ranks_col, rare_ids_col)
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to the original text, with any ``▁`` as a space. A null array yields null.

    Control pieces, null elements and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes become U+FFFD.
    """
    surfaces = pa.array([*model.surfaces, b""])
    empty_id = len(model.surfaces)
    adds_space = model.adds_space

    def decode_chunk(id_lists: pa.Array) -> pa.Array:
        offsets = id_lists.offsets.to_numpy()
        token_ids = (
            id_lists.values[offsets[0] : offsets[-1]].fill_null(empty_id).to_numpy()
        )
        pieces = surfaces.take(
            np.where((token_ids >= 0) & (token_ids < empty_id), token_ids, empty_id)
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], pieces), b""
        )
        if adds_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(id_lists.is_valid(), texts, None)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        bounds = [
            *np.flatnonzero(
                np.diff(id_lists.offsets.to_numpy()[1:] // _IDS_AT_A_TIME, prepend=-1)
            ),
            len(id_lists),
        ]
        return pa.concat_arrays(
            [decode_chunk(id_lists[start:end]) for start, end in pairwise(bounds)]
        )

    return make_valid_utf8(decode_batch(ids).cast("string"))


def _build_lexicon(
    texts: DataFrame, model: PieceModel, broadcast_words: int
) -> Checkpoint:
    """Checkpoint each distinct ``word`` with its ``count``, ``ids`` and a ``frequent`` flag for words to broadcast."""
    spark = texts.sparkSession
    fragment_model_proto = model.for_fragments
    parallelism = spark.sparkContext.defaultParallelism
    counts = stored(_word_counts(texts, model.word_breaks()))
    is_short = octet_length("word") <= MAX_WORD_LENGTH
    # Broadcasting a word costs more than joining it when it has fewer occurrences than there are workers.
    words_df = flag_most_frequent(counts.rows.where(is_short), broadcast_words)
    words_df = words_df.withColumn(
        "frequent", col("frequent") & (col("count") > parallelism)
    )
    num_tasks = max(math.ceil(counts.measures["count"] / _WORDS_PER_TASK), parallelism)

    @arrow_udf("array<int>")
    def encode_long_words(words: pa.Array) -> pa.Array:
        processor = SentencePieceProcessor(model_proto=fragment_model_proto)
        return pa.array(
            processor.encode(words.to_pylist(), num_threads=1), _ID_LIST_TYPE
        )

    long_words_df = counts.rows.where(~is_short).withColumns(
        {"frequent": lit(False), "ids": encode_long_words("word")}
    )
    # Each task has few enough words to hash-aggregate their lattice edges in memory, which avoids sorting them twice.
    with setting(spark, _AGG_FALLBACK_THRESHOLD_KEY, str(2 * _WORDS_PER_TASK)):
        lexicon = stored(
            segment_words(words_df, model, num_tasks).unionByName(long_words_df)
        )
    counts.release()
    return lexicon


def _split_words(
    texts: pa.Array, breaks: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat, dictionary-encoded array of the texts' words, and each text's offset into it."""
    words, words_per_text = [], []
    for chunk in iter_chunks(texts):
        text_offsets = lengths_to_offsets(pc.binary_length(chunk).to_numpy())
        data = _to_byte_array(chunk)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = breaks.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words.append(
            pa.StringArray.from_buffers(
                len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
            )
        )
        words_per_text.append(np.diff(np.searchsorted(word_offsets, text_offsets)))
    return pa.concat_arrays(words).dictionary_encode(), lengths_to_offsets(
        np.concatenate(words_per_text)
    )


def _to_byte_array(values: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(values.cast(pa.binary()).drop_null().to_pylist()), np.uint8
    )


def _word_counts(texts: DataFrame, breaks: np.ndarray) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch.column(0), _LOOKUP_BYTES):
                words, _ = _split_words(chunk, breaks)
                yield pa.record_batch(
                    {
                        "word": words.dictionary,
                        "count": np.bincount(words.indices.to_numpy()),
                    }
                )

    return (
        texts.mapInArrow(count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _lookup_word_ranks(text: Column, breaks: np.ndarray, words_bc: Broadcast) -> Column:
    """Return the packed, 1-based frequency ``ranks`` of a text's words, and its ``rare`` words, which get rank 0."""

    @arrow_udf("ranks binary, rare array<string>")
    def lookup_ranks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            chunk for batch in batches for chunk in iter_chunks(batch, _LOOKUP_BYTES)
        ):
            words, offsets = _split_words(texts, breaks)
            dictionary_ranks = (
                pc.index_in(words.dictionary, value_set=words_bc.value)
                .fill_null(-1)
                .to_numpy()
                + 1
            )
            ranks = dictionary_ranks.take(words.indices.to_numpy())
            rare_idx = np.flatnonzero(ranks == 0)
            rare_words = pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, offsets),
                words.take(rare_idx).dictionary_decode(),
            )
            yield pa.StructArray.from_arrays(
                [_pack_ranks(ranks, offsets), rare_words], ["ranks", "rare"]
            )

    return lookup_ranks(text)


def _assemble_token_ids(
    ranks: Column, rare_ids: Column, word_ids_bc: Broadcast
) -> Column:
    """Concatenate the token ids of a text's frequent and rare words in their original order."""

    @arrow_udf("array<int>")
    def assemble_ids(ranks_batch: pa.Array, rare_ids_batch: pa.Array) -> pa.Array:
        lookup = pa.concat_arrays(
            [
                word_ids_bc.value.cast(_ID_LIST_TYPE),
                rare_ids_batch.flatten().cast(_ID_LIST_TYPE),
            ]
        )
        chunks, next_rare_idx = [], len(word_ids_bc.value)
        for packed in iter_chunks(ranks_batch, _RANK_BYTES_PER_BATCH):
            ranks, offsets = _unpack_ranks(packed)
            lookup_idx = ranks - 1
            rare_idx = np.flatnonzero(ranks == 0)
            lookup_idx[rare_idx] = next_rare_idx + np.arange(len(rare_idx))
            next_rare_idx += len(rare_idx)
            id_lists = lookup.take(lookup_idx)
            chunks.append(
                pa.ListArray.from_arrays(
                    id_lists.offsets.take(offsets),
                    id_lists.values,
                    mask=packed.is_null(),
                )
            )
        return pa.concat_arrays(chunks)

    return assemble_ids(ranks, rare_ids)


def _pack_ranks(ranks: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
    """Pack ranks into one byte string per text, as varints whose first byte has the high bit set."""
    digits = np.stack(
        [(ranks >> shift & 127).astype(np.uint8) for shift in _RANK_SHIFTS], axis=1
    )
    digits[:, 0] |= 128
    data = digits[
        np.stack([(ranks | 1) >> shift > 0 for shift in _RANK_SHIFTS], axis=1)
    ]
    offsets = np.append(np.flatnonzero(data >= 128), len(data))[text_offsets].astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _unpack_ranks(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = _to_byte_array(packed)
    rank_offsets = np.flatnonzero(data >= 128)
    ranks = (data[rank_offsets] & 127).astype(np.int32)
    widths = np.diff(rank_offsets, append=len(data))
    for digit, shift in enumerate(_RANK_SHIFTS[1:], 1):
        multibyte_idx = np.flatnonzero(widths > digit)
        ranks[multibyte_idx] |= (
            data[rank_offsets[multibyte_idx] + digit].astype(np.int32) << shift
        )
    return ranks, np.searchsorted(
        rank_offsets,
        lengths_to_offsets(pc.binary_length(packed).fill_null(0).to_numpy()),
    )
