"""An entity resolution model that scores whether two accounts belong to the same person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    col,
    least,
    lit,
    nullif,
    split,
    struct,
    substring_index,
    zeroifnull,
)

from strongroom.functions.columns import last_by
from strongroom.functions.text import normalize_text, levenshtein_similarity
from strongroom.operators.joins import lookup_join
from strongroom.sources.literals import create_literal_df

PROFILE_ATTRIBUTES = ["name", "birth_date", "email", "city", "postal_code"]
# Sentinel value that the source uses for an unknown birth date.
UNKNOWN_BIRTH_DATE = "1900-01-01"


def build_profiles(changes_df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Build a ``profile`` per key from its latest known personal attributes, normalized for comparison."""
    cleaned_df = changes_df.dropna(subset=key).withColumn(
        "birth_date", nullif(col("birth_date").cast("string"), lit(UNKNOWN_BIRTH_DATE))
    )
    latest_values = [
        normalize_text(last_by(name, order, where=col(name).isNotNull())).alias(name)
        for name in PROFILE_ATTRIBUTES
    ]
    return cleaned_df.groupBy(key).agg(struct(*latest_values).alias("profile"))


def add_pair_features(
    pairs_df: DataFrame, key_cols: tuple[str, str], profiles_df: DataFrame
) -> DataFrame:
    """Add the model's features to key pairs, using the output of ``build_profiles``.

    Every feature is symmetric and defaults to 0 (no evidence) if either profile lacks the attribute.
    """
    enriched_df = pairs_df
    for key_col, profile_col in zip(key_cols, ("_a", "_b")):
        enriched_df = lookup_join(
            enriched_df,
            profiles_df.toDF(key_col, profile_col),
            [key_col],
            like=pairs_df,
        )
    features = {
        name: zeroifnull(value.cast("double"))
        for name, value in _build_feature_columns().items()
    }
    return enriched_df.withColumns(features).drop("_a", "_b")


def train_match_model(features_df: DataFrame, label_col: str) -> PipelineModel:
    """Fit a logistic regression on the rows from ``add_pair_features`` that are labelled 0 or 1."""
    feature_cols = list(_build_feature_columns())
    labelled_df = features_df.where(col(label_col).isin(0, 1)).select(
        col(label_col).cast("double").alias("label"), *feature_cols
    )
    # Add one all-zero example per class so that a model can be fitted before both classes have been observed.
    prior_df = create_literal_df(
        features_df.sparkSession, [{"label": 0.0}, {"label": 1.0}], "label double"
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        labelled_df.unionByName(
            prior_df.withColumns(dict.fromkeys(feature_cols, lit(0.0)))
        )
    )


def load_model(path: str) -> PipelineModel:
    """Load a model that was persisted with its ``save`` method."""
    return PipelineModel.load(path)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``score``, the estimated match probability, to the output of ``add_pair_features``."""
    return model.transform(features_df).select(
        *features_df.columns, vector_to_array("probability")[1].alias("score")
    )


def area_under_roc(scored_df: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC for pairs labelled 0 or 1, or ``None`` if either class is missing."""
    labelled_df = scored_df.where(col(label_col).isin(0, 1))
    if labelled_df.select(label_col).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol=label_col
    ).evaluate(labelled_df)


def _build_feature_columns() -> dict[str, Column]:
    """Build features that compare the profiles ``_a`` and ``_b``, ranging from -1 (mismatch) to 1 (match)."""

    def get_pair(attribute: str) -> list[Column]:
        return [col(profile_col)[attribute] for profile_col in ("_a", "_b")]

    def compare_exact(left: Column, right: Column) -> Column:
        return 2 * (left == right).cast("int") - 1

    def compare_fuzzy(left: Column, right: Column) -> Column:
        return 2 * levenshtein_similarity(left, right) - 1

    tokens = [array_distinct(split(name, " ")) for name in get_pair("name")]
    return {
        **{
            f"same_{name}": compare_exact(*get_pair(name))
            for name in PROFILE_ATTRIBUTES
        },
        "close_name": compare_fuzzy(*get_pair("name")),
        # Relatives share surnames and an address, so the given name is a separate feature.
        "close_given_name": compare_fuzzy(
            *[substring_index(name, " ", 1) for name in get_pair("name")]
        ),
        "shared_name_words": 2
        * array_size(array_intersect(*tokens))
        / least(*map(array_size, tokens))
        - 1,
        "same_birth_year": compare_exact(
            *[substring_index(date, "-", 1) for date in get_pair("birth_date")]
        ),
        "same_birth_month": compare_exact(
            *[substring_index(date, "-", 2) for date in get_pair("birth_date")]
        ),
        "close_mailbox": compare_fuzzy(
            *[substring_index(email, "@", 1) for email in get_pair("email")]
        ),
    }
