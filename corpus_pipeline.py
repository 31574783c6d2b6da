"""Five-stage pipeline that converts raw documents into padded training batches.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUT_DIR

Each stage reads the previous stage's checkpoint from shared storage, so executor loss only recomputes part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from strongroom import llm
from strongroom.llm.frames import stored
from strongroom.llm.jobs import BYTE_PAIR_FILE, read_table
from strongroom.llm.vocabularies import vocabulary_path
from strongroom.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no identifiable language, using a model trained on the ``lang`` column."""
    return llm.drop_unidentified(docs, llm.fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or rejected by quality rules fitted on the ``labels`` table."""
    return llm.drop_low_quality(
        docs, llm.fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return llm.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    model = llm.fit_pii_model(llm.planted_examples(docs))
    return llm.redact_pii(docs, model).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row of padded ``input_ids`` per sequence with its batch and slot."""
    tokenizer = llm.BytePairTokenizer(spark, vocabulary_path(BYTE_PAIR_FILE))
    return llm.fill_batches(llm.plan_batches(docs, tokenizer), docs, tokenizer)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_copy),
    ("pii", redact_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    The first stage drops null and empty texts, and the third drops duplicate rows. Nulls in other columns and any
    extra columns pass through to the last stage. Long texts are not truncated. Empty input produces no batches.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = stored(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into padded training batches."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the batches")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
