"""Toxicity scoring with a linear model over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with logistic loss and log-scaled counts instead of
binary features, because insults tend to repeat in toxic text while accidental matches in clean text do not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    desc,
    exp,
    greatest,
    lit,
    log,
    struct,
)
from pyspark.sql.types import StructType

from strongroom.llm.frames import sample_labelled_texts, stored, text_or_empty
from strongroom.llm.tasks import distinct, to_list_array, prepare_executors

NGRAM_SIZES = (3, 4, 5, 6)

_BUCKET_BITS = 22
# Fibonacci hashing constant: the odd 32-bit integer closest to 2^32 divided by the golden ratio.
_MIXER = np.uint32(0x9E3779B9)
_WINDOW_CHARACTERS = 1 << 20
_SMOOTHING = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hash ``buckets``, their log-count ``ratios``, and the linear model fitted on the scaled features."""

    buckets: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 2000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on a sample of at most ``max_examples`` documents. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Only the ``max_features`` most discriminative n-grams are kept, which bounds the model size. ``penalty`` is the
    elastic net strength relative to the summed loss. Null labels are ignored. Unless both classes are present and
    have text, every score is the smoothed fraction of toxic examples, or nearly 0 if there are no examples.
    """
    prepare_executors(docs.sparkSession)
    examples = sample_labelled_texts(docs, labels, "toxic", max_examples).select(
        text_or_empty().alias("text"), "label"
    )
    buckets, ratios = _select_top_ngrams(examples, max_features)
    features_df = examples.select(
        _scaled_features(col("text"), buckets, ratios).alias("features"), "label"
    )
    training = stored(features_df, toxic=count_if(col("label") == 1))
    num_toxic = training.measures["toxic"]
    num_examples = training.measures["count"]
    if not len(buckets):
        return ToxicityModel(
            buckets,
            ratios,
            ratios,
            math.log((num_toxic + 0.01) / (num_examples - num_toxic + 1)),
        )

    vector_reader = docs.sparkSession.read.schema(
        StructType().add("features", VectorUDT()).add("label", "integer")
    )
    # Standardization is disabled because it would undo the log-count ratio scaling.
    lr = LogisticRegression(
        regParam=penalty / num_examples,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=60,
    )
    lr_model = lr.fit(vector_reader.parquet(*training.rows.inputFiles()))
    training.release()
    return ToxicityModel(
        buckets, ratios, lr_model.coefficients.toArray(), lr_model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, overwriting any existing column with that name.

    Null or empty text has no n-grams and is scored from the intercept alone. Long texts are not truncated. Rows are
    scored independently, so identical texts get the same score and empty input gives empty output.
    """
    prepare_executors(docs.sparkSession)
    weights = model.ratios * model.coefficients

    @arrow_udf("double")
    def compute_margins(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                weights[indices] @ values
                for indices, values in _extract_features(texts, model.buckets)
            ],
            pa.float64(),
        )

    return docs.withColumn(
        "score", 1 / (1 + exp(-model.intercept - compute_margins(text_or_empty())))
    )


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams in the lowercased text, one bounded-size window at a time."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _WINDOW_CHARACTERS):
        window = padded[start : start + _WINDOW_CHARACTERS + max(NGRAM_SIZES)]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        hashes, bucket_arrays = code_points * _MIXER, []
        for size in range(2, max(NGRAM_SIZES) + 1):
            hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[size - 1 :]) * _MIXER
            if size in NGRAM_SIZES:
                bucket_arrays.append(hashes[:_WINDOW_CHARACTERS] >> (32 - _BUCKET_BITS))
        yield np.concatenate(bucket_arrays)


def _select_top_ngrams(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative buckets, by G-test on document frequencies, and their log-count ratios."""
    partial_df = examples.mapInArrow(
        _count_document_frequencies, "bucket long, clean long, toxic long"
    )
    sum_exprs = {name: F.sum(name) for name in ("clean", "toxic")}
    counts = stored(
        partial_df.groupBy("bucket").agg(
            *[expr.alias(name) for name, expr in sum_exprs.items()]
        ),
        **sum_exprs,
    )
    totals = counts.measures
    if not (totals["clean"] and totals["toxic"]):
        return np.empty(0, np.int64), np.empty(0)

    def log_prob(class_name: str) -> Column:
        return log(
            (col(class_name) + _SMOOTHING)
            / (totals[class_name] + _SMOOTHING * totals["count"])
        )

    def g_test_term(class_name: str) -> Column:
        expected = (col("clean") + col("toxic")) * (
            totals[class_name] / (totals["clean"] + totals["toxic"])
        )
        return col(class_name) * log(greatest(class_name, lit(1)) / expected)

    top_df = counts.rows.orderBy(
        desc(g_test_term("clean") + g_test_term("toxic")), "bucket"
    ).limit(max_features)
    selected = top_df.select(
        "bucket", (log_prob("toxic") - log_prob("clean")).alias("ratio")
    ).toArrow()
    counts.release()
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents that contain each bucket within one partition."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
            seen = np.empty(0, np.uint32)
            for buckets in ngram_buckets(text.as_py()):
                seen = distinct(np.concatenate([seen, buckets]))
            counts[label][seen] += 1
    used_buckets = np.flatnonzero(counts.any(axis=0))
    clean_counts, toxic_counts = counts[:, used_buckets].astype(np.int64)
    yield pa.record_batch(
        {"bucket": used_buckets, "clean": clean_counts, "toxic": toxic_counts}
    )


def _extract_features(
    texts: pa.Array, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sparse features for each text: indices into ``buckets`` and the corresponding log-scaled counts."""
    bucket_to_index = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    is_feature = bucket_to_index >= 0
    for text in texts:
        windows = (
            bucket_to_index[window[is_feature.take(window)]]
            for window in ngram_buckets(text.as_py())
        )
        counts = sum(
            np.bincount(features, minlength=len(buckets)) for features in windows
        )
        indices = np.flatnonzero(counts)
        yield indices, np.log1p(counts[indices])


def _scaled_features(text: Column, buckets: np.ndarray, ratios: np.ndarray) -> Column:
    """Return the text's features scaled by ``ratios``, as a struct in Spark's sparse vector storage format."""

    @arrow_udf("indices array<int>, values array<double>")
    def vectorize(texts: pa.Array) -> pa.Array:
        rows = [
            (indices, ratios[indices] * values)
            for indices, values in _extract_features(texts, buckets)
        ]
        fields = [
            to_list_array([row[0] for row in rows], np.int32),
            to_list_array([row[1] for row in rows], np.float64),
        ]
        return pa.StructArray.from_arrays(fields, ["indices", "values"])

    entries = vectorize(text)
    sparse_type = lit(0).cast("byte").alias("type")
    size = lit(len(buckets)).alias("size")
    return struct(
        sparse_type,
        size,
        entries["indices"].alias("indices"),
        entries["values"].alias("values"),
    )
