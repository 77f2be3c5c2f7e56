"""Queries that run each text operator on a full table in a data directory, replacing long values with digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import byte_bpe
from docmart.llm.chat_format import format_chats
from docmart.llm.decontamination import decontaminate
from docmart.llm.jaccard_join import join_similar
from docmart.llm.language_model import fit_language_model
from docmart.llm.line_dedup import drop_common_lines
from docmart.llm.quality import fit_quality
from docmart.llm.substring_dedup import remove_repeated_substrings
from docmart.llm.support.frames import repartition_if_small
from docmart.llm.toxicity import ToxicityModel, fit_toxicity

# Minimum probability at which a document is classified as toxic.
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def load_default_ranks(tokenizer_dir: str | None = None) -> byte_bpe.Ranks:
    """Load the 50,000-token vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return byte_bpe.load_ranks(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = table(spark, data_dir, "labels").filter(~_is_held_out(5))
    return fit_toxicity(table(spark, data_dir, "documents"), labels)


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate and prefix conversations, and format the rest as ChatML with their training spans."""
    return format_chats(table(spark, data_dir, "conversations"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    return byte_bpe.encode(
        table(spark, data_dir, "documents"), load_default_ranks(), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored_df = train_toxicity_model(spark, data_dir).score(
        table(spark, data_dir, "documents")
    )
    return scored_df.select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("hits").cast("long").alias("n_hits"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus, and a baseline."""
    documents = table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~_is_held_out(10)))
    train_tokens = F.lit(model.vocabulary.total).cast("long").alias("train_tokens")
    scored_df = model.score(documents).withColumn("held_out", _is_held_out(10))
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of lines found in ten or more documents, and a digest of the remaining text."""
    deduplicated_df = drop_common_lines(table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules and the classifier."""
    documents = table(spark, data_dir, "documents")
    scored_df = fit_quality(documents, table(spark, data_dir, "labels")).judge(
        documents
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select("doc_id", *metric_columns, "base_failed", "kept", "quality")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items, and a digest of the matched item ids."""
    overlap_df = decontaminate(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and how many documents have at least 80% shingle overlap with it."""
    return join_similar(table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def passages_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated 35-word windows, and a digest of the remaining words."""
    kept_words = F.array_remove(F.split("kept_text", r"[\x20\x09-\x0D]"), "")
    deduplicated_df = remove_repeated_substrings(table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.concat_ws(" ", kept_words), 256).alias("kept_sha256"),
    )


def _is_held_out(modulus: int) -> Column:
    """Return whether the CRC-32 of the document id is divisible by ``modulus``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(0)
