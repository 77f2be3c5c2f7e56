import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from docmart.llm import substring_dedup
from docmart.llm.substring_dedup import (
    measure_longest_repeats,
    remove_repeated_substrings,
)
from docmart.llm.support.packed import pack
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_in_order,
    random_words,
    ngrams,
    remove_spans,
    words_of,
)


@pytest.mark.parametrize("window", [3, 35])
def test_removal_matches_brute_force_ngram_counts(
    spark, small_buckets, ids_for, window
):
    rng = random.Random(12)
    shared = random_words(rng, 300)
    repeated = random_words(rng, 40)
    near_miss = random_words(rng, 34)
    excerpts = [
        shared[start : start + rng.randint(10, 60)]
        for start in rng.choices(range(250), k=25)
    ]
    documents = [
        random_words(rng, rng.randrange(9))
        + excerpt
        + random_words(rng, rng.randrange(9))
        for excerpt in excerpts
    ]
    documents += [
        repeated + ["between"] + repeated,
        near_miss,
        near_miss,
        ["la"] * 35,
        ["ta"] * 36,
        random_words(rng, 20_000) + shared,
    ]
    texts = [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        for words in documents
    ]
    texts += [*EDGE_CASE_TEXTS, *[" ".join(random_words(rng, 35))] * 2]

    counts = Counter(
        ngram for text in texts for ngram in ngrams(words_of(text), window)
    )
    result = remove_repeated_substrings(
        make_corpus(spark, texts, ids_for(texts)), window
    )
    actual = collect_in_order(
        result, "n_words", "n_removed", "kept_text", "removed_spans"
    )
    for text, (n_words, n_removed, kept_text, spans) in zip(texts, actual, strict=True):
        words = words_of(text)
        removed = {
            i + j
            for i, ngram in enumerate(ngrams(words, window))
            if counts[ngram] > 1
            for j in range(window)
        }
        assert (n_words, n_removed) == (len(words), len(removed))
        assert words_of(kept_text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert kept_text == remove_spans(text, spans)


def test_window_doubling_continues_until_no_repeats_remain(spark):
    rng = random.Random(13)
    expected_by_length = {8: 0, 9: 9, 34: 18, 35: 35, 300: 280}
    texts = [
        " ".join(words + random_words(rng, 5))
        for words in (random_words(rng, n) for n in expected_by_length)
        for _ in range(2)
    ]
    assert collect_in_order(
        measure_longest_repeats(make_corpus(spark, texts)), "repeat_words"
    )[::2] == list(expected_by_length.values())


def test_corpus_without_repeats_is_unchanged(spark):
    texts = [" ".join(random_words(random.Random(seed), 50)) for seed in range(3)]
    assert (
        collect_in_order(
            remove_repeated_substrings(make_corpus(spark, texts)), "kept_text"
        )
        == texts
    )


def test_hot_window_hash_is_spread_across_buckets():
    starts = np.arange(100_000)
    buckets = substring_dedup._partition_by_hash(
        np.zeros_like(starts), starts, np.full(len(starts), 7, np.uint64), 16
    )
    assert (
        buckets["size"].sum() == len(starts)
        and buckets["size"].max() < len(starts) / 10
    )


def test_bucket_assignment_is_deterministic_across_task_retries():
    def run_task(row_ids):
        windows = {
            "row": np.repeat(row_ids, 2),
            "start": np.tile([0, 9], len(row_ids)),
            "name": np.full(2 * len(row_ids), 7),
        }
        task_input = pa.table(pack(windows, np.arange(2 * len(row_ids)))).select(
            ["bucket", "size", "widths", *windows]
        )
        return pa.table(substring_dedup._extend_windows(9, 64, task_input))

    assert run_task([1, 2, 3]) == run_task([3, 1, 2])
