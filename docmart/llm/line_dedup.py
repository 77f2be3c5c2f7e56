"""Line-level deduplication: remove boilerplate shared by many documents, such as menus and licence headers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.llm.support.frames import Corpus
from docmart.llm.support.scratch import ScratchStorage
from docmart.operators.joins import skew_safe_join


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove common lines from each text, adding ``kept_text``, ``n_lines`` and ``n_dropped``.

    Lines are normalized for comparison by trimming ASCII whitespace and lowercasing A-Z. A normalized line is
    common if it has at least ``min_length`` code points and appears in at least ``min_documents`` distinct
    documents. Every occurrence is dropped. A null or empty text counts as one empty line.

    Only 128-bit hashes and positions are aggregated and joined, and hot keys use a broadcast join.
    """
    corpus = Corpus(documents, doc_id, text)
    scratch = ScratchStorage(documents.sparkSession)
    lines = corpus.texts.select(
        "row", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(string.whitespace)))
    digest = F.unhex(
        F.md5(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    )
    hashed = trimmed.filter(F.length("line") >= min_length).select(
        "row", "position", digest.alias("digest")
    )
    occurrences = scratch.write(hashed)

    doc_counts = occurrences.groupBy("digest").agg(
        F.count_distinct("row").alias("documents")
    )
    common_digests = doc_counts.filter(F.col("documents") >= min_documents).select(
        "digest"
    )
    dropped_positions = (
        skew_safe_join(occurrences, common_digests, ["digest"], "left_semi")
        .groupBy("row")
        .agg(F.collect_list("position").alias("at"))
    )
    dropped_positions = scratch.write(dropped_positions)
    scratch.release(occurrences)
    return corpus.with_results(dropped_positions, _remove_lines)


def _remove_lines(text: Column, dropped: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped["at"]
        )
        return F.concat_ws(
            "\n", F.transform(positions, lambda position: lines[position])
        )

    # Wrap the lines in a single-element array so the text is split once rather than once per position.
    cleaned_text = F.transform(F.array(F.split(text, "\n")), concat_remaining_lines)[0]
    return F.struct(
        F.when(dropped.isNull(), text).otherwise(cleaned_text).alias("kept_text"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size(dropped["at"])).cast("long").alias("n_dropped"),
    )
