"""Compression-based language identification: pick the language whose context tree gives the shortest code length."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode, when

from strongroom.llm.context_trees import MAX_ORDER, ContextTree, iter_byte_ngrams
from strongroom.llm.frames import (
    let,
    flag_most_frequent,
    stored,
    text_or_empty,
    expand_struct,
)
from strongroom.llm.tasks import iter_chunks, prepare_executors, releasing_memory

UNDETERMINED = "und"

# Maps non-letter ASCII characters to spaces, since digits and symbols carry no language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def fit_language_model(
    docs: DataFrame, order: int = 4, max_nodes: int = 2_000_000
) -> dict[str, ContextTree]:
    """Fit one context tree per ``lang`` on the untruncated ``text``, with contexts of up to ``order`` bytes.

    ``max_nodes`` caps the model size and is split evenly across languages. A language over its limit is pruned to
    its most frequent nodes, so rare contexts back off to shorter ones. Rows with a null language or no letters are
    ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    prepare_executors(docs.sparkSession)

    @releasing_memory
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    for ngrams, _ in iter_byte_ngrams(_normalize_texts(texts), order):
                        uniques, counts = pc.value_counts(ngrams).flatten()
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(lang, len(uniques)),
                                "run": uniques,
                                "count": counts,
                            }
                        )

    examples = docs.where(col("lang").isNotNull()).select(
        "lang", _text_if_has_letters(text_or_empty()).alias("text")
    )
    length_markers = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = array(*[col("run") % marker + marker for marker in length_markers])
    node_counts = stored(
        examples.mapInArrow(count_ngrams, "lang string, run long, count long")
        .select("lang", explode(suffixes).alias("node"), "count")
        .groupBy("lang", "node")
        .agg(F.sum("count").alias("count"))
    )
    nodes_per_lang = max_nodes // max(
        1, node_counts.rows.select("lang").distinct().count()
    )
    top_nodes = (
        flag_most_frequent(node_counts.rows, nodes_per_lang, per=["lang"])
        .where("frequent")
        .toArrow()
    )
    node_counts.release()
    trees = {}
    for lang in sorted(top_nodes["lang"].unique().to_pylist()):
        lang_nodes = top_nodes.filter(pc.equal(top_nodes["lang"], lang))
        trees[lang] = ContextTree.of(
            lang_nodes["node"].to_numpy(), lang_nodes["count"].to_numpy(), order
        )
    return trees


def identify_language(docs: DataFrame, model: Mapping[str, ContextTree]) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` under a uniform prior, and its code length in ``bits_per_byte``.

    Texts that are null or have no letters get ``und``, with score 0 and null bits, as do all texts if the model is
    empty. Texts are never truncated. Ties are broken by language name. Rows are scored independently, so duplicates
    get the same prediction and empty input gives empty output. Existing columns with the output names are replaced.
    """
    return expand_struct(docs, _prediction_column(docs, model))


def drop_unidentified(
    docs: DataFrame,
    model: Mapping[str, ContextTree],
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = float("inf"),
) -> DataFrame:
    """Keep the rows confidently identified as one of ``languages`` (default: all languages in the model).

    The score is relative to the model's languages only. Set ``max_bits_per_byte`` to also reject unknown languages;
    a value of 8 requires the encoded text to be no larger than the raw text.
    """

    def is_accepted(prediction: Column) -> Column:
        is_target_lang = prediction.lang_pred.isin(
            list(model if languages is None else languages)
        )
        return (
            is_target_lang
            & (prediction.score >= min_score)
            & (prediction.bits_per_byte <= max_bits_per_byte)
        )

    return docs.where(let(_prediction_column(docs, model), is_accepted))


def _text_if_has_letters(text: Column) -> Column:
    return when(text.rlike(r"\p{L}"), text).otherwise("")


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, replace non-letter ASCII characters with spaces and collapse whitespace."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [b" ".join(text.translate(_LETTERS_ONLY).split()) for text in lowercased]


def _prediction_column(docs: DataFrame, model: Mapping[str, ContextTree]) -> Column:
    prepare_executors(docs.sparkSession)
    labels = [*sorted(model), UNDETERMINED]
    trees = docs.sparkSession.sparkContext.broadcast(
        [model[lang] for lang in sorted(model)]
    )

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    @releasing_memory
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                texts = _normalize_texts(chunk)
                sizes = np.array([len(text) for text in texts])
                bits = _code_lengths(texts, trees.value)
                is_undetermined = (sizes == 0) | (not trees.value)
                min_bits = bits.min(axis=0)
                score = np.where(
                    is_undetermined, 0, 1 / np.exp2(min_bits - bits).sum(axis=0)
                )
                lang = pa.array(labels).take(
                    np.where(is_undetermined, len(labels) - 1, bits.argmin(axis=0))
                )
                bits_per_byte = pa.array(
                    min_bits / np.maximum(sizes, 1), mask=is_undetermined
                )
                yield pa.StructArray.from_arrays(
                    [lang, score, bits_per_byte],
                    ["lang_pred", "score", "bits_per_byte"],
                )

    return predict_language(_text_if_has_letters(text_or_empty()))


def _code_lengths(texts: list[bytes], trees: list[ContextTree]) -> np.ndarray:
    """Return each text's code length in bits, one row per tree. Repeated n-grams are looked up once."""
    bits = np.zeros((max(len(trees), 1), len(texts)))
    for ngrams, offsets in iter_byte_ngrams(
        texts, max((tree.order for tree in trees), default=0)
    ):
        encoded = pa.array(ngrams).dictionary_encode()
        uniques = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        non_empty = np.flatnonzero(np.diff(offsets))
        for row, tree in zip(bits, trees, strict=False):
            row[non_empty] += np.add.reduceat(
                tree.code_lengths(uniques).take(indices), offsets[non_empty]
            )
    return bits
