"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df, rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nblank lines\n\n",
    "ÄÖÜ İstanbul ſ K no-break em\x1cseparator\x00nul",
    "🎁🎁 漢字かな é it's we'll 'quoted' 12,345.6",
    "x" * 5_000,
]

# Names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "_row",
    "ROW_",
    "result",
    "facts",
    "carried",
    "digest",
    "position",
    "word",
    "cluster",
    "a.b",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: list, length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def random_words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}é" for _ in range(count)]


def make_corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a three-partition corpus with each text's index in ``place``, plus all ``CONFLICTING_COLUMNS``."""
    texts = list(texts)
    ids = [7 * index - 10 for index in range(len(texts))] if ids is None else ids
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            "place int",
            *[f"`{name}` string" for name in CONFLICTING_COLUMNS],
        ]
    )
    records = [
        (*document, index, *CONFLICTING_COLUMNS)
        for index, document in enumerate(zip(ids, texts, strict=True))
    ]
    return make_df(spark, schema, records).repartition(3)


def collect_in_order(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` in ``make_corpus`` input order, asserting that ``CONFLICTING_COLUMNS`` are unchanged."""
    records = sorted(rows(df), key=lambda row: row["place"])
    assert all(row[name] == name for row in records for name in CONFLICTING_COLUMNS)
    return [
        tuple(row[name] for name in columns) if len(columns) > 1 else row[columns[0]]
        for row in records
    ]


def remove_spans(text: str | None, spans: list[dict]) -> str:
    offsets = [
        0,
        *(offset for span in spans for offset in (span["start"], span["end"])),
        None,
    ]
    return "".join(
        (text or "")[start:end]
        for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )
