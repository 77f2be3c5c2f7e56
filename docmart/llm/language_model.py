"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained with Spark.

Texts are split on ASCII whitespace, A-Z are lowercased, and an end token is appended. N-grams are not pruned.
Counts are pre-aggregated within each task and shuffled by the hash of the full n-gram, so neither frequent
n-grams nor frequent contexts cause bucket skew.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.sorted_hashes import SortedHashTable
from docmart.llm.support.arrays import (
    sizes_to_bounds,
    assign_buckets,
    combine,
    factorize,
    pad_rows,
    row_sums,
    sliding_window_columns,
    window_starts,
)
from docmart.llm.support.batches import Columns, map_groups, map_rows, map_slices
from docmart.llm.support.frames import sanitize_text, with_struct_fields
from docmart.llm.support.mapped import ArrayStore
from docmart.llm.support.packed import (
    Records,
    required_bucket_count,
    pack,
    packed_schema,
    unpack,
)
from docmart.llm.support.scratch import ScratchStorage
from docmart.llm.support.words import TokenizedBatch, hash_words

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Id 0 is the start token and id 1 is the unknown word; vocabulary ids follow.
_FIRST_WORD_ID = 2
# The end token is the empty string, which cannot collide with a real word.
_END_TOKEN = pa.array([""])
# Context statistics: the total count of an n-gram's extensions, and how many have a count of 1, 2 and 3+.
_CONTEXT_FIELDS = ("total", "once", "twice", "often")


@dataclass(frozen=True)
class NgramTable:
    """The n-grams of one order. ``spectrum`` holds the counts of counts for 1, 2, 3, 4 and 5+."""

    table: SortedHashTable
    spectrum: tuple[int, ...]
    total: int

    @property
    def discounts(self) -> np.ndarray:
        count_of_counts = self.spectrum
        if all(count_of_counts[:4]):
            scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
            estimates = [
                count
                - (count + 1)
                * scale
                * count_of_counts[count]
                / count_of_counts[count - 1]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array(FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class LanguageModel:
    """A picklable handle to a model's files and summary statistics. Valid as long as the files exist."""

    vocabulary: NgramTable
    orders: tuple[NgramTable, ...]

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (the log10 probability of the text), ``perplexity``, ``n_tokens`` and ``n_known``.

        Also adds ``base_score``, the log10 probability under a smoothed unigram baseline. A null or empty text
        is scored as just the end token. No shuffle is needed: workers look up n-grams in memory-mapped files.
        """
        schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
        return with_struct_fields(
            documents, map_rows(self._score, schema, sanitize_text(text))
        )

    def _score(self, texts: pa.Array) -> Columns:
        context_length = len(self.orders) - 1
        token_ids, unigram_counts, padded_bounds = _tokenize(
            self.vocabulary.table, texts, context_length
        )
        positions = window_starts(padded_bounds, context_length + 1) + context_length
        num_tokens = np.diff(padded_bounds) - context_length
        bounds = sizes_to_bounds(num_tokens)
        vocab_size = sum(self.vocabulary.spectrum) + 1

        probs = np.full(len(positions), 1 / vocab_size)
        n1, n2, *n3_plus = self.orders[0].spectrum
        # Unigrams use the empty context. Each higher order uses the n-grams of the order below as its contexts.
        context_stats = np.array([[self.orders[0].total, n1, n2, sum(n3_plus)]])
        context_indices = 0
        for length, ngram_table in enumerate(self.orders, 1):
            _, ngram_stats, ngram_indices = ngram_table.table.get(
                combine(*sliding_window_columns(token_ids, length))
            )
            discounts = ngram_table.discounts
            context_totals = context_stats[:, 0]
            discounted_counts = (
                ngram_stats[:, 0] - discounts[np.minimum(ngram_stats[:, 0], 3)]
            )
            backoff_mass = np.where(context_totals > 0, context_stats @ discounts, 1)
            interpolated_counts = (
                discounted_counts[ngram_indices[positions - length + 1]]
                + backoff_mass[context_indices] * probs
            )
            probs = interpolated_counts / np.maximum(context_totals, 1)[context_indices]
            context_stats = ngram_stats[:, 1:]
            context_indices = ngram_indices[positions - length]

        baseline_probs = (unigram_counts[positions] + BASE_SMOOTHING) / (
            self.vocabulary.total + BASE_SMOOTHING * vocab_size
        )
        score = row_sums(np.log10(probs), bounds)
        return {
            "n_tokens": num_tokens,
            "n_known": row_sums(unigram_counts[positions] > 0, bounds),
            "base_score": row_sums(np.log10(baseline_probs), bounds),
            "score": score,
            "perplexity": 10 ** (-score / num_tokens),
        }


def fit_language_model(
    documents: DataFrame, order: int = 3, text: str = "text"
) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens and write them to shared storage.

    The highest order uses raw counts. Each lower order is derived from the one above and uses continuation
    counts: the number of distinct words that precede an n-gram. Unigrams are interpolated with a uniform
    distribution over the vocabulary plus one unknown word. If ``documents`` is empty, every token is unknown
    and has probability 1.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = documents.sparkSession
    texts = documents.select(sanitize_text(text).alias("text"))
    scratch = ScratchStorage(spark)
    vocabulary = _fit_vocabulary(texts, scratch)
    buckets = required_bucket_count(vocabulary.total)
    counts_by_order = {}
    partial_counts = map_slices(
        texts,
        partial(_count_highest_order_ngrams, vocabulary.table, order, buckets),
        _ngram_schema(order, order),
    )
    for length in range(order, 0, -1):
        ngram_counts = map_groups(
            partial_counts,
            ["bucket"],
            partial(_sum_bucket, length),
            _ngram_schema(length, order),
        )
        counts_by_order[length] = ngram_counts = scratch.write(ngram_counts)
        if length > 1:
            partial_counts = map_slices(
                ngram_counts,
                partial(_derive_lower_order_ngrams, length, buckets),
                _ngram_schema(length - 1, order),
            )

    ngram_tables = []
    for length, ngram_counts in counts_by_order.items():
        table = SortedHashTable(
            ArrayStore.new(spark),
            buckets,
            1 if length == order else 1 + len(_CONTEXT_FIELDS),
        )
        ngram_tables.insert(
            0,
            _materialize_table(
                table,
                map_slices(
                    ngram_counts,
                    partial(_save_ngram_shards, table, length),
                    _SUMMARY_SCHEMA,
                ),
            ),
        )
        scratch.release(ngram_counts)
    return LanguageModel(vocabulary, tuple(ngram_tables))


_SUMMARY_SCHEMA = "shard long, total long, spectrum array<long>"


def _summarize_shard(shard: int, counts: np.ndarray) -> tuple[int, int, np.ndarray]:
    return shard, int(counts.sum()), np.bincount(np.minimum(counts, 5), minlength=6)[1:]


def _materialize_table(table: SortedHashTable, summaries: DataFrame) -> NgramTable:
    """Trigger the job that writes a table's shards, and aggregate the per-shard summaries."""
    sum_aggs = [
        F.zeroifnull(F.sum(column))
        for column in [F.col("total"), *[F.col("spectrum")[i] for i in range(5)]]
    ]
    saved_shards, total, *spectrum = summaries.agg(
        F.collect_list("shard"), *sum_aggs
    ).first()
    table.folder.publish(summaries.sparkSession)
    return NgramTable(
        replace(table, empty=frozenset(range(table.shards)).difference(saved_shards)),
        tuple(spectrum),
        total,
    )


def _fit_vocabulary(texts: DataFrame, scratch: ScratchStorage) -> NgramTable:
    word_counts = (
        map_slices(texts, _count_words, "key long, uses long")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"))
    )
    word_counts = scratch.write(word_counts)
    table = SortedHashTable(
        ArrayStore.new(texts.sparkSession),
        required_bucket_count(word_counts.count()),
        1,
    )
    shard = F.shiftright(F.shiftrightunsigned("key", 32) * table.shards, 32)
    summaries = map_groups(
        word_counts.withColumn("shard", shard),
        ["shard"],
        partial(_save_vocabulary_shard, table),
        _SUMMARY_SCHEMA,
    )
    vocabulary = _materialize_table(table, summaries)
    scratch.release(word_counts)
    return vocabulary


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = TokenizedBatch(pc.ascii_lower(batch["text"]))
    keys = np.append(hash_words(words.vocabulary), hash_words(_END_TOKEN))
    return {
        "key": keys.view(np.int64),
        "uses": np.append(np.bincount(words.codes), len(batch)),
    }


def _save_vocabulary_shard(table: SortedHashTable, group: pa.Table) -> Columns:
    shard = group["shard"][0].as_py()
    counts = group["uses"].to_numpy()
    table.save(shard, group["key"].to_numpy().view(np.uint64), [counts])
    return _summaries_to_columns([_summarize_shard(shard, counts)])


def _save_ngram_shards(
    table: SortedHashTable, length: int, buckets: pa.RecordBatch
) -> Columns:
    """Save each input row, which holds one complete bucket, as a shard."""
    summaries = []
    for i, shard in enumerate(buckets["bucket"].to_pylist()):
        columns = list(unpack(buckets[i : i + 1]).values())
        table.save(shard, combine(*columns[:length]), columns[length:])
        summaries.append(_summarize_shard(shard, columns[length]))
    return _summaries_to_columns(summaries)


def _summaries_to_columns(rows: list[tuple]) -> Columns:
    return dict(zip(("shard", "total", "spectrum"), map(list, zip(*rows))))


def _tokenize(
    vocabulary: SortedHashTable, texts: pa.Array, context_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token ids, training counts and per-text bounds, left-padding with ``context_length`` start tokens."""
    words = TokenizedBatch(pc.ascii_lower(texts))
    entry_ids, counts, result_indices = vocabulary.get(
        np.append(hash_words(words.vocabulary), hash_words(_END_TOKEN))
    )
    entry_ids = entry_ids[result_indices]
    counts = counts[result_indices, 0]
    codes, bounds = pad_rows(words.codes + 1, words.bounds, context_length, 1)
    codes[bounds[1:] - 1] = len(entry_ids)
    return (
        np.append(0, entry_ids + _FIRST_WORD_ID)[codes],
        np.append(0, counts)[codes],
        bounds,
    )


def _word_fields(length: int) -> list[str]:
    return [f"word_{i}" for i in range(length)]


def _ngram_schema(length: int, order: int) -> str:
    return packed_schema(
        [*_word_fields(length), "count", *(_CONTEXT_FIELDS if length < order else ())]
    )


def _sum_ngram_counts(
    word_columns: list[np.ndarray], counts: Records
) -> tuple[Records, np.ndarray]:
    """Group by n-gram and sum the counts. Returns the aggregated records and their hashes."""
    hashes, codes = factorize(combine(*word_columns))
    representative_rows = np.empty(len(hashes), np.int64)
    representative_rows[codes] = np.arange(len(codes))
    ngrams = {
        field: column[representative_rows]
        for field, column in zip(
            _word_fields(len(word_columns)), word_columns, strict=True
        )
    }
    return (
        ngrams
        | {
            field: np.bincount(codes, values).astype(np.int64)
            for field, values in counts.items()
        },
        hashes,
    )


def _count_highest_order_ngrams(
    vocabulary: SortedHashTable, order: int, buckets: int, batch: pa.RecordBatch
) -> Columns:
    token_ids, _, bounds = _tokenize(vocabulary, batch["text"], order - 1)
    starts = window_starts(bounds, order)
    ngrams, hashes = _sum_ngram_counts(
        [token_ids[starts + offset] for offset in range(order)],
        {"count": np.ones(len(starts))},
    )
    return pack(ngrams, assign_buckets(hashes, buckets))


def _sum_bucket(length: int, group: pa.Table) -> Columns:
    partial_counts = unpack(group)
    ngrams, hashes = _sum_ngram_counts(
        [partial_counts.pop(field) for field in _word_fields(length)], partial_counts
    )
    return pack(ngrams, np.full(len(hashes), group["bucket"][0].as_py()))


def _derive_lower_order_ngrams(
    length: int, buckets: int, longer: pa.RecordBatch
) -> Columns:
    """Emit a continuation count for each n-gram's suffix and context statistics for its prefix.

    The two are packed into separate rows so that their all-zero fields take no space.
    """
    ngrams = unpack(longer)
    is_observed = ngrams["count"] > 0
    word_columns = [ngrams[field][is_observed] for field in _word_fields(length)]
    counts = ngrams["count"][is_observed]

    def aggregate_and_pack(
        key_columns: list[np.ndarray], values: Records
    ) -> pa.RecordBatch:
        aggregated, hashes = _sum_ngram_counts(key_columns, values)
        fields = [*_word_fields(length - 1), "count", *_CONTEXT_FIELDS]
        records = dict.fromkeys(fields, np.zeros(len(hashes), np.int8)) | aggregated
        return pa.record_batch(pack(records, assign_buckets(hashes, buckets)))

    context_stats = dict(
        zip(
            _CONTEXT_FIELDS, (counts, counts == 1, counts == 2, counts > 2), strict=True
        )
    )
    packed = pa.concat_batches(
        [
            aggregate_and_pack(word_columns[1:], {"count": np.ones(len(counts))}),
            aggregate_and_pack(word_columns[:-1], context_stats),
        ]
    )
    return dict(zip(packed.schema.names, packed.columns, strict=True))
