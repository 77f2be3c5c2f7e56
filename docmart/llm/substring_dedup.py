"""Substring deduplication by prefix doubling (Karp, Miller and Rosenberg, 1972).

A window can only repeat if both of its halves do. All short windows are therefore compared once, and each
later level pairs only repeated windows into windows of twice the length. A longer window's hash (the ``name``
field) is derived from the hashes of its halves, so later levels never read the texts. Hashes are 64-bit, and a
collision at a single level removes nothing unless both halves really repeat.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.llm.support.arrays import (
    assign_buckets,
    combine,
    range_coverage_mask,
    factorize,
    is_repeated,
    row_sums,
)
from docmart.llm.support.batches import (
    Columns,
    make_list_array,
    map_groups,
    map_rows,
    map_slices,
)
from docmart.llm.support.frames import Corpus
from docmart.llm.support.packed import (
    Records,
    required_bucket_count,
    pack,
    packed_schema,
    unpack,
)
from docmart.llm.support.scratch import ScratchStorage
from docmart.llm.support.words import SPANS_SCHEMA, TokenizedBatch
from docmart.operators.combine import union_all

# Minimum starting length for doubling. Shorter windows repeat by chance and would prune few candidates.
MIN_WINDOW_WORDS = 8

_BYTES_PER_WORD = 6
_WINDOW_SCHEMA = packed_schema(["row", "start", "name"])
_CANDIDATE_SCHEMA = packed_schema(["row", "start", "name", "known"])


def remove_repeated_substrings(
    documents: DataFrame, window: int = 35, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Adds ``kept_text``, ``removed_spans`` (code points, end exclusive), ``n_words`` and ``n_removed``. Words are
    split on ASCII whitespace and compared without normalisation. All occurrences are removed, so no copy of a
    duplicated text is retained. Nothing is removed from null texts or texts shorter than the window.
    """
    corpus = Corpus(documents, doc_id, text)
    scratch = ScratchStorage(documents.sparkSession)
    for length, windows in iter_repeated_windows(corpus.texts, window):
        if length == window:
            break
    schema = "row long, runs array<struct<first: long, end: long>>"
    runs_df = scratch.write(
        map_groups(windows, ["bucket"], partial(_merge_covered_ranges, window), schema)
    )

    def remove_runs(texts: Column, matches: Column) -> Column:
        result_schema = f"kept_text string, removed_spans {SPANS_SCHEMA}, n_words long, n_removed long"
        return map_rows(_remove_word_ranges, result_schema, texts, matches["runs"])

    return corpus.with_results(runs_df, remove_runs)


def measure_longest_repeats(
    documents: DataFrame, window: int = 35, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``repeat_words``, the largest doubling length at which a document has a repeated window, or 0 if none.

    The longest repeated passage has at least this many words and fewer than twice as many. Use it to distinguish
    boilerplate phrases from copied pages and to tune the ``window`` of ``remove_repeated_substrings``.
    """
    corpus = Corpus(documents, doc_id, text)
    scratch = ScratchStorage(documents.sparkSession)
    level_dfs = [
        scratch.write(
            map_groups(windows, ["bucket"], _distinct_rows, "row long")
        ).withColumn("length", F.lit(length))
        for length, windows in iter_repeated_windows(corpus.texts, window)
    ]
    max_length_df = (
        union_all(level_dfs).groupBy("row").agg(F.max("length").alias("length"))
    )
    return corpus.with_results(
        max_length_df,
        lambda _, matches: F.struct(
            F.zeroifnull(matches["length"]).alias("repeat_words")
        ),
    )


def iter_repeated_windows(
    texts: DataFrame, target_length: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's length and repeated windows, bucketed by document, up to and including the first empty level.

    The lengths roughly double and are chosen to include ``target_length``. A target of 35 gives 9, 18, 35, 70 and
    so on, where the two halves of a 35-word window overlap by one word. Each level's table is deleted once the
    next level has been materialised.
    """
    if target_length < 1:
        raise ValueError("A window needs at least one word.")
    pending_lengths = [target_length]
    while (half := math.ceil(pending_lengths[-1] / 2)) >= MIN_WINDOW_WORDS:
        pending_lengths.append(half)
    scratch = ScratchStorage(texts.sparkSession)
    length = pending_lengths.pop()
    previous_df = None
    # Materialise shuffled input: each hash's representative window depends on row order and must be stable on retry.
    if "Exchange" in texts._jdf.queryExecution().executedPlan().toString():
        texts = scratch.write(texts)
    buckets = required_bucket_count(
        (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BYTES_PER_WORD
    )
    candidates_df = map_slices(
        texts, partial(_hash_all_windows, length, buckets), _CANDIDATE_SCHEMA
    )
    while True:
        repeated_df = scratch.write(
            map_groups(
                candidates_df,
                ["bucket"],
                partial(_filter_repeated_windows, buckets),
                _WINDOW_SCHEMA,
            )
        )
        if previous_df is not None:
            scratch.release(previous_df)
        yield length, repeated_df
        if not (num_windows := repeated_df.agg(F.sum("size")).first()[0]):
            return
        next_length = pending_lengths.pop() if pending_lengths else 2 * length
        buckets = required_bucket_count(num_windows)
        candidates_df = map_groups(
            repeated_df,
            ["bucket"],
            partial(_extend_windows, next_length - length, buckets),
            _CANDIDATE_SCHEMA,
        )
        length, previous_df = next_length, repeated_df


def _hash_all_windows(length: int, buckets: int, batch: pa.RecordBatch) -> Columns:
    words = TokenizedBatch(batch["text"])
    starts, hashes = words.windows(length)
    text_indices = words.text_numbers[starts]
    return _partition_by_hash(
        batch["row"].to_numpy()[text_indices],
        starts - words.bounds[text_indices],
        hashes,
        buckets,
    )


def _partition_by_hash(
    row_ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray, buckets: int
) -> Columns:
    """Assign one representative window per hash to that hash's bucket.

    Other windows with the same hash are already ``known`` to repeat, so they are spread over all buckets to
    avoid skew from hot keys.
    """
    distinct_hashes, codes = factorize(hashes)
    representative_indices = np.empty(len(distinct_hashes), np.int64)
    representative_indices[codes] = np.arange(len(codes))
    bucket_ids = assign_buckets(combine(row_ids, starts >> 6), buckets)
    bucket_ids[representative_indices] = assign_buckets(distinct_hashes, buckets)
    return pack(
        {
            "row": row_ids,
            "start": starts,
            "name": hashes,
            "known": (np.bincount(codes) > 1)[codes],
        },
        bucket_ids,
    )


def _filter_repeated_windows(buckets: int, group: pa.Table) -> Columns:
    windows = unpack(group)
    repeat_mask = (windows.pop("known") > 0) | is_repeated(windows["name"])
    windows = {field: values[repeat_mask] for field, values in windows.items()}
    return pack(windows, assign_buckets(combine(windows["row"]), buckets))


def _sort_by_position(group: pa.Table) -> Records:
    """Sort windows by document and start offset, adding a ``place`` sort key with wide gaps between documents."""
    windows = unpack(group)
    row_ids, codes = factorize(windows["row"])
    windows["place"] = (np.argsort(np.argsort(row_ids))[codes] << 32) + windows["start"]
    order = np.argsort(windows["place"])
    return {field: values[order] for field, values in windows.items()}


def _extend_windows(step: int, buckets: int, group: pa.Table) -> Columns:
    """Pair each repeated window with the repeated window that starts ``step`` words later, if there is one."""
    windows = _sort_by_position(group)
    positions = windows["place"]
    hashes = windows["name"]
    right = np.minimum(np.searchsorted(positions, positions + step), len(positions) - 1)
    left = np.flatnonzero(positions[right] == positions + step)
    return _partition_by_hash(
        windows["row"][left],
        windows["start"][left],
        combine(hashes[left], hashes[right[left]]),
        buckets,
    )


def _distinct_rows(group: pa.Table) -> Columns:
    return {"row": factorize(unpack(group)["row"])[0]}


def _merge_covered_ranges(length: int, group: pa.Table) -> Columns:
    windows = _sort_by_position(group)
    first_indices = np.flatnonzero(
        np.diff(windows["place"], prepend=-length - 1) > length
    )
    last_indices = np.append(first_indices[1:], len(windows["place"])) - 1
    row_ids, codes = factorize(windows["row"][first_indices])
    bounds = np.searchsorted(codes, np.arange(len(row_ids) + 1))
    return {
        "row": row_ids,
        "runs": make_list_array(
            bounds,
            first=windows["start"][first_indices],
            end=windows["start"][last_indices] + length,
        ),
    }


def _remove_word_ranges(texts: pa.Array, run_lists: pa.Array) -> Columns:
    words = TokenizedBatch(texts)
    runs = run_lists.flatten()
    text_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(run_lists).fill_null(0).to_numpy()
    )
    is_removed = range_coverage_mask(
        len(words),
        text_offsets + runs.field("first").to_numpy(),
        text_offsets + runs.field("end").to_numpy(),
    )
    kept_texts, removed_spans = words.cut(is_removed)
    return {
        "kept_text": kept_texts,
        "removed_spans": removed_spans,
        "n_words": words.counts,
        "n_removed": row_sums(is_removed, words.bounds),
    }
