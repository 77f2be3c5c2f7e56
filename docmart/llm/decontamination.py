"""Benchmark decontamination: remove benchmark passages from training texts using suffix automata."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.suffix_automaton import ROOT_STATE, AutomatonMatcher, SuffixAutomaton
from docmart.llm.support.arrays import (
    sizes_to_bounds,
    range_coverage_mask,
    pad_rows,
    ranges,
    row_sums,
)
from docmart.llm.support.batches import Columns, map_groups, map_rows
from docmart.llm.support.frames import sanitize_text, with_struct_fields
from docmart.llm.support.mapped import ArrayStore
from docmart.llm.support.words import (
    SPANS_SCHEMA,
    TokenizedBatch,
    make_byte_class,
    flatten_bytes,
    from_bytes,
)

# Target bytes of benchmark text per automaton shard. Bounds the memory needed to build each automaton.
AUTOMATON_BYTES = 1 << 20

# Matches everything except ASCII punctuation, whitespace and control characters. Input must be lowercased first.
_WORD_BYTE_CLASS = make_byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_item_share: float = 1.0,
    max_coverage: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Remove spans that overlap an item of ``benchmark`` (item_id, text), ignoring ASCII case and punctuation.

    A matching word sequence is a hit if it has at least ``min_words`` words or covers ``min_item_share`` of an
    item. Adds ``kept_text``, ``removed_spans`` (code points, end exclusive), ``n_words``, ``n_hit``, the sorted
    ``item_ids`` as strings, and ``longest_match`` in words, whether or not it is a hit. A document is ``rejected``
    if hits cover more than ``max_coverage`` of its words, or if removing them creates a new hit.

    Null texts are treated as empty, and items without words never match. Item ids are deduplicated; an item with
    a null id can match but is omitted from ``item_ids``. Documents are not shuffled, and the benchmark is not
    collected to the driver.
    """
    if min_words < 1 or not 0 < min_item_share <= 1:
        raise ValueError(
            "min_words must be positive and min_item_share between 0 and 1."
        )
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        sanitize_text("text").alias("text"),
    )
    items = items.distinct()
    num_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / AUTOMATON_BYTES
        ),
    )
    folder = ArrayStore.new(documents.sparkSession)
    sharded_items = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)).cast("string")
    )
    shard_rows = map_groups(
        sharded_items,
        ["shard"],
        partial(_build_automaton_shard, folder, min_words, min_item_share),
        "shard string",
    ).collect()
    folder.publish(documents.sparkSession)
    scan_batch = partial(
        _scan, folder, [shard for (shard,) in shard_rows], max_coverage
    )
    schema = f"""kept_text string, removed_spans {SPANS_SCHEMA}, n_words long, n_hit long, item_ids array<string>,
                 longest_match long, rejected boolean"""
    return with_struct_fields(
        documents, map_rows(scan_batch, schema, sanitize_text(text))
    )


def _build_automaton_shard(
    folder: ArrayStore, min_words: int, min_item_share: float, items: pa.Table
) -> Columns:
    """Build and save one shard's automaton, with the end state of each item's windows (minimum-length hits)."""
    items = items.sort_by("item_id")
    words = TokenizedBatch(
        pc.ascii_lower(items["text"].combine_chunks()), _WORD_BYTE_CLASS
    )
    sequences = [codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])]
    automaton = SuffixAutomaton.of(sequences)
    items_by_window = {}
    item_ids = items["item_id"].combine_chunks().drop_null()
    for item_idx, sequence in enumerate(sequences):
        length = min(min_words, math.ceil(min_item_share * len(sequence)))
        for state in automaton.suffix_states(sequence, length):
            items_by_window.setdefault((state, length), set()).update(
                [item_idx] if item_idx < len(item_ids) else []
            )
    window_keys = sorted(items_by_window)
    states, lengths = np.array(window_keys, np.int64).reshape(-1, 2).T
    state_windows, nearest = automaton.index(states)
    (word_bytes, word_bounds), (id_bytes, id_bounds) = flatten_bytes(
        words.vocabulary
    ), flatten_bytes(item_ids)
    folder.write(
        shard := items["shard"][0].as_py(),
        **automaton.matcher()._asdict(),
        state_windows=state_windows,
        nearest=nearest,
        window_lengths=lengths,
        window_items=np.array(
            [item_idx for key in window_keys for item_idx in items_by_window[key]],
            np.int64,
        ),
        window_item_bounds=sizes_to_bounds(
            np.array([len(items_by_window[key]) for key in window_keys], np.int64)
        ),
        word_bytes=word_bytes,
        word_bounds=word_bounds,
        id_bytes=id_bytes,
        id_bounds=id_bounds,
    )
    return {"shard": [shard]}


class _AutomatonShard:
    """A saved automaton and its benchmark items. The arrays are memory-mapped, so opening a shard is cheap."""

    def __init__(self, folder: ArrayStore, name: str):
        self._arrays = arrays = folder.read(name)
        self.automaton = AutomatonMatcher(
            *[arrays[field] for field in AutomatonMatcher._fields]
        )
        self.vocabulary = from_bytes(arrays["word_bytes"], arrays["word_bounds"])
        self._ids = from_bytes(arrays["id_bytes"], arrays["id_bounds"])

    def may_end_window(self, states: np.ndarray) -> np.ndarray:
        return self._arrays["nearest"][states] != ROOT_STATE

    def windows(self, state: int, match_length: int) -> Iterator[tuple[int, int]]:
        """Yield the index and length of each window that is a suffix of the match."""
        nearest, bounds, lengths = (
            self._arrays[name]
            for name in ("nearest", "state_windows", "window_lengths")
        )
        while (state := nearest[state]) != ROOT_STATE:
            yield from (
                (i, lengths[i])
                for i in range(bounds[state], bounds[state + 1])
                if lengths[i] <= match_length
            )
            state = self.automaton.links[state]

    def item_ids(self, windows: np.ndarray) -> list[str]:
        """Return the ids of the items that contain any of the given ``windows``."""
        bounds = self._arrays["window_item_bounds"]
        item_indices = self._arrays["window_items"][
            ranges(bounds[windows], bounds[windows + 1] - bounds[windows])
        ]
        return self._ids.take(np.unique(item_indices)).to_pylist()


@dataclass
class _Matches:
    words: TokenizedBatch
    hit: np.ndarray
    longest: np.ndarray
    item_ids: list[set[str]]


def _find_matches(folder: ArrayStore, shards: list[str], texts: pa.Array) -> _Matches:
    words = TokenizedBatch(pc.ascii_lower(texts), _WORD_BYTE_CLASS)
    # Prepend an out-of-vocabulary token to each text so that matches cannot cross text boundaries.
    codes, bounds = pad_rows(words.codes + 1, words.bounds, 1, 0)
    longest_match = np.zeros(len(texts), np.int64)
    item_ids = [set() for _ in range(len(texts))]
    hit_lengths = np.zeros(len(words), np.int64)
    for shard in (_AutomatonShard(folder, name) for name in shards):
        symbols = np.append(
            -1, pc.index_in(words.vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
        )
        states, match_lengths = shard.automaton.stream(symbols[codes])
        longest_match = np.maximum(
            longest_match, np.maximum.reduceat(match_lengths, bounds[:-1])
        )
        positions = np.flatnonzero(shard.may_end_window(states))
        windows_by_text = defaultdict(set)
        for pos, text_idx in zip(
            positions.tolist(),
            (np.searchsorted(bounds, positions) - 1).tolist(),
            strict=True,
        ):
            for window, length in shard.windows(states[pos], match_lengths[pos]):
                hit_lengths[pos - text_idx - 1] = max(
                    hit_lengths[pos - text_idx - 1], length
                )
                windows_by_text[text_idx].add(window)
        for text_idx, windows in windows_by_text.items():
            item_ids[text_idx].update(shard.item_ids(np.fromiter(windows, np.int64)))
    ends = np.flatnonzero(hit_lengths) + 1
    return _Matches(
        words,
        range_coverage_mask(len(words), ends - hit_lengths[ends - 1], ends),
        longest_match,
        item_ids,
    )


def _scan(
    folder: ArrayStore, shards: list[str], max_coverage: float, texts: pa.Array
) -> Columns:
    matches = _find_matches(folder, shards, texts)
    words = matches.words
    cleaned_texts, removed_spans = words.cut(matches.hit, spelling=texts)
    hit_counts = row_sums(matches.hit, words.bounds)
    rejected = hit_counts > max_coverage * words.counts
    if len(rescan_indices := np.flatnonzero((hit_counts > 0) & ~rejected)):
        new_matches = _find_matches(folder, shards, cleaned_texts.take(rescan_indices))
        rejected[rescan_indices] = (
            row_sums(new_matches.hit, new_matches.words.bounds) > 0
        )
    return {
        "kept_text": cleaned_texts,
        "removed_spans": removed_spans,
        "n_words": words.counts,
        "n_hit": hit_counts,
        "item_ids": [sorted(ids) for ids in matches.item_ids],
        "longest_match": matches.longest,
        "rejected": rejected,
    }
