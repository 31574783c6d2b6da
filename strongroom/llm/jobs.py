"""Jobs that run each corpus operator with its production settings on the Parquet tables in a data directory.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``quality`` and ``toxic`` for some of those ids;
``pages`` has ``page_id`` and ``url``; ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from strongroom.llm.frames import text_or_empty
from strongroom.llm.hamming_search import nearest_codes, sign_code
from strongroom.llm.language import fit_language_model, identify_language
from strongroom.llm.near_duplicates import near_duplicate_groups
from strongroom.llm.packing import plan_batches
from strongroom.llm.piece_model import PieceModel
from strongroom.llm.pieces import decode_pieces, encode_pieces
from strongroom.llm.pii import find_pii, fit_pii_model
from strongroom.llm.pii_examples import planted_examples
from strongroom.llm.quality import fit_quality_rules, judge_quality
from strongroom.llm.sharding import assign_shards, record_size
from strongroom.llm.toxicity import fit_toxicity_model, score_toxicity
from strongroom.llm.url_filter import UrlFilter
from strongroom.llm.vocabularies import BytePairTokenizer, vocabulary_path
from strongroom.sources.literals import create_literal_df

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_PAIR_FILE = "byte_bpe_50k.tiktoken"

# Crawl allow/block rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return true for the 25% of documents held out from classifier training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, with a checksum for verifying each document.

    ``law`` names the metric the shards are balanced on. ``grown_shard`` is null because adding a shard would move
    every shard boundary.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size(col("text")).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded = assign_shards(
        records, num_shards, col("size"), [col("doc_id"), col("text_crc32")]
    )
    return sharded.select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the spans flagged ``certain``."""
    docs = read_table(spark, data_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(docs, fit_pii_model(planted_examples(docs))).select(
        "doc_id",
        *map(count_spans, ["email", "ip", "card", "phone"]),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check the decode round trip by comparing text hashes."""
    model = PieceModel.load(vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    encoded = encode_pieces(docs, model)
    round_trip = xxhash64(decode_pieces(col("ids"), model)) == col("text_hash")
    n_tokens = zeroifnull(array_size("ids")).cast("long")
    return encoded.select(
        "doc_id", n_tokens.alias("n_tokens"), "ids", round_trip.alias("round_trip")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` nearest vectors, by sign-bit Hamming distance, for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    codes = vectors.select(
        col("vec_id").alias("id"), sign_code(col("embedding")).alias("code")
    )
    return nearest_codes(codes, codes.where(col("id") % 20 == 0), k)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, whether it passes, and the learned rule that rejects it, if any."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(
        docs, fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES`` and the matching rule. Unmatched pages are allowed."""
    records = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in URL_RULES
    ]
    url_filter = UrlFilter.build(
        create_literal_df(spark, records, "verdict string, host string, path string")
    )
    return url_filter.judge(
        read_table(spark, data_dir, "pages").select("page_id", "url")
    ).drop("url")


def batch_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign a bucket, batch and slot to each document's token sequences."""
    tokenizer = BytePairTokenizer(spark, vocabulary_path(BYTE_PAIR_FILE, tokenizer_dir))
    return plan_batches(read_table(spark, data_dir, "documents"), tokenizer).drop(
        "source_row"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (col("score") >= threshold).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
