"""PII detection and redaction: high-recall patterns generate candidate spans, and boosted trees classify them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, xxhash64

from strongroom.llm.boosting import NUM_BINS, BoostedTrees, fit_platt_scaling, sigmoid
from strongroom.llm.frames import hash_sample, stored, text_or_empty
from strongroom.llm.pii_candidates import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    find_candidate_spans,
    find_strict_spans,
    extract_span_features,
)
from strongroom.llm.tasks import prepare_executors

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, certain: boolean, probability: double>>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "certain": pa.bool_(),
        "probability": pa.float64(),
    }
)
_SCORING_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class PiiModel:
    """A boosted-tree classifier with Platt scaling parameters and a redaction threshold for each PII kind."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: dict[str, float]

    def probabilities(self, features: list[list[int]]) -> np.ndarray:
        return sigmoid(
            self.slope * self.trees.margins(np.array(features)) + self.offset
        )


def fit_pii_model(
    labelled_df: DataFrame, max_candidates: int = 50_000, min_precision: float = 0.98
) -> PiiModel:
    """Train on texts with ground-truth ``spans`` (``kind``, ``start``, ``end``), e.g. from ``planted_examples``.

    Candidates and their features are extracted in Spark, and a sample of at most ``max_candidates`` is collected to
    the driver. Candidates from two thirds of the texts train the trees. The holdout set is used to calibrate them and
    to select, for each kind, the lowest threshold of at least 0.5 that meets ``min_precision``. Raises ``ValueError``
    if the texts contain no candidates.
    """
    prepare_executors(labelled_df.sparkSession)
    text = text_or_empty()
    texts_df = labelled_df.select(
        text.alias("text"), "spans", xxhash64(text).alias("text_hash")
    )
    candidates_df = texts_df.mapInArrow(
        _label_candidates,
        "text_hash long, kind string, features array<int>, label boolean",
    )
    checkpoint = stored(
        candidates_df.withColumn("key", xxhash64("text_hash", "features"))
    )
    sample = hash_sample(checkpoint.rows, "key", max_candidates).toArrow()
    checkpoint.release()
    if not len(sample):
        raise ValueError("the labelled texts have no candidate spans")

    features = np.minimum(
        pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1),
        NUM_BINS - 1,
    )
    labels, kinds = sample["label"].to_numpy(), sample["kind"].to_numpy()
    is_holdout = sample["text_hash"].to_numpy() % 3 == 0
    trees = BoostedTrees.fit(
        np.asfortranarray(features[~is_holdout]), labels[~is_holdout]
    )
    margins, labels, kinds = (
        trees.margins(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    slope, offset = fit_platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + offset)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return PiiModel(trees, slope, offset, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column of detected PII, with ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

    Offsets are in code points, and spans are sorted by kind (in ``KINDS`` order) and then by start. Strict matches
    are always included and flagged ``certain``. Candidates that meet their threshold are included unless they overlap
    a strict match or a selected candidate of higher probability. Ties go to the longer span, then the earlier one.

    Null or empty text yields no spans, and texts are never truncated. Rows are processed independently, so duplicates
    get identical results and empty input produces empty output. An existing ``spans`` column is overwritten.
    """
    prepare_executors(docs.sparkSession)

    @arrow_udf(_SPANS_SCHEMA)
    def find_pii_spans(texts: pa.Array) -> pa.Array:
        rows = [[]] * len(texts)
        for row_idx, (_, strict, predicted) in _detect_spans(texts, model).items():
            spans = [(*span, True, 1.0) for span in strict] + [
                (*span, False, p) for span, p in predicted.items()
            ]
            rows[row_idx] = sorted(
                spans, key=lambda span: (KINDS.index(span[0]), span[1])
            )
        return pa.array(rows, pa.list_(_ARROW_SPAN_TYPE))

    return docs.withColumn("spans", find_pii_spans(text_or_empty()))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts and texts without spans are unchanged.
    """
    prepare_executors(docs.sparkSession)

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        rows = [None] * len(texts)
        for row_idx, (text, strict, predicted) in _detect_spans(texts, model).items():
            parts, cursor = [], 0
            for span in sorted([*strict, *predicted], key=lambda span: span.start):
                if span.start >= cursor:
                    parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
                cursor = max(cursor, span.end)
            rows[row_idx] = "".join([*parts, text[cursor:]]) if parts else None
        return pa.array(rows, pa.string())

    return docs.withColumn("text", coalesce(redact_batch(text_or_empty()), "text"))


def _detect_spans(
    batch: pa.Array, model: PiiModel
) -> dict[int, tuple[str, list[Span], dict[Span, float]]]:
    """Map each row index that passes the prefilter to its text, strict spans and predicted spans' probabilities."""
    matching_idx = np.flatnonzero(
        pc.match_substring_regex(batch, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    texts = dict(
        zip(matching_idx.tolist(), batch.take(matching_idx).to_pylist(), strict=True)
    )
    predicted = {row_idx: {} for row_idx in texts}
    candidates = (
        (row_idx, span)
        for row_idx, text in texts.items()
        for span in find_candidate_spans(text)
    )
    while chunk := list(islice(candidates, _SCORING_BATCH_SIZE)):
        probabilities = model.probabilities(
            [extract_span_features(texts[row_idx], span) for row_idx, span in chunk]
        )
        for (row_idx, span), probability in zip(
            chunk, probabilities.tolist(), strict=True
        ):
            if probability >= model.thresholds[span.kind]:
                predicted[row_idx][span] = probability
    strict = {row_idx: find_strict_spans(text) for row_idx, text in texts.items()}
    return {
        i: (text, strict[i], _remove_overlapping_spans(predicted[i], strict[i]))
        for i, text in texts.items()
    }


def _remove_overlapping_spans(
    probabilities: dict[Span, float], strict_spans: list[Span]
) -> dict[Span, float]:
    is_covered = np.zeros(max((span.end for span in probabilities), default=0), bool)
    selected = {}
    for span in strict_spans:
        is_covered[span.start : span.end] = True
    for span in sorted(
        probabilities,
        key=lambda span: (-probabilities[span], span.start - span.end, span.start),
    ):
        if not is_covered[span.start : span.end].any():
            is_covered[span.start : span.end], selected[span] = (
                True,
                probabilities[span],
            )
    return selected


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's features and label, which is positive only for an exact match to a ground-truth span."""
    fields = {
        "text_hash": pa.int64(),
        "kind": pa.string(),
        "features": pa.list_(pa.int32()),
        "label": pa.bool_(),
    }
    for batch in batches:
        rows = []
        for example in batch.to_pylist():
            text, true_spans = example["text"], {
                (s["kind"], s["start"], s["end"]) for s in example["spans"] or []
            }
            rows += [
                (
                    example["text_hash"],
                    s.kind,
                    extract_span_features(text, s),
                    s in true_spans,
                )
                for s in find_candidate_spans(text)
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold, from 0.5 in steps of 0.01, that meets ``min_precision``, or 1.0 if none does."""
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= min_precision * len(selected_labels):
            return float(threshold)
    return 1.0
