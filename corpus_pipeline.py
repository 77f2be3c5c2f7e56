"""Corpus preprocessing pipeline: toxicity filtering, line and document deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the labels
and the benchmark. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import byte_bpe
from docmart.llm.decontamination import decontaminate
from docmart.llm.jaccard_join import join_similar
from docmart.llm.line_dedup import drop_common_lines
from docmart.llm.queries import (
    TOXICITY_THRESHOLD,
    load_default_ranks,
    table,
    train_toxicity_model,
)
from docmart.llm.support.scratch import ScratchStorage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts have no hits."""
    scored = train_toxicity_model(spark, sf_dir).score(_alias_passthrough_columns(docs))
    return _restore_columns(scored.filter(F.col("toxicity") < TOXICITY_THRESHOLD), docs)


def drop_stock_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more documents. Documents are kept even if they become empty."""
    return _restore_columns(
        drop_common_lines(_alias_passthrough_columns(docs)),
        docs,
        edited=F.col("n_dropped") > 0,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each cluster. Texts with no words form a single cluster."""
    return _restore_columns(
        join_similar(_alias_passthrough_columns(docs)).filter("is_first"), docs
    )


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are mostly contaminated."""
    decontaminated = decontaminate(
        _alias_passthrough_columns(docs), table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(
        decontaminated.filter(~F.col("rejected")), docs, edited=F.col("n_hit") > 0
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``token_ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    encoded = byte_bpe.encode(docs.select("doc_id", "text"), load_default_ranks())
    return encoded.select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_stock_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    scratch = ScratchStorage(spark)
    docs = table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = scratch.write(stage(spark, docs, sf_dir))
        if stage_index:
            scratch.release(previous_docs)
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so they cannot collide with an operator's output columns."""
    return docs.toDF(*_safe_column_names(docs))


def _restore_columns(
    result: DataFrame, docs: DataFrame, edited: Column | None = None
) -> DataFrame:
    """Restore the columns of ``docs``, updating the text and its length from ``kept_text`` where ``edited`` is true."""
    if edited is not None:
        replacements = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
        updates = {
            name: value for name, value in replacements.items() if name in docs.columns
        }
        result = result.withColumns(
            {
                name: F.when(edited, new).otherwise(F.col(name))
                for name, new in updates.items()
            }
        )
    return result.select(*_safe_column_names(docs)).toDF(*docs.columns)


def _safe_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text", "n_chars") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
