import math
import random
import re

import numpy as np
import pytest

from docmart.llm import decontamination, suffix_automaton
from docmart.llm.decontamination import decontaminate
from docmart.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_in_order,
    lower,
    ngrams,
    remove_spans,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.mark.parametrize("short_match", [1, 2, 4, 20])
def test_automaton_tracks_longest_match(monkeypatch, short_match):
    monkeypatch.setattr(suffix_automaton, "_SHORT_MATCH", short_match)
    rng = random.Random(7)
    for _ in range(200):
        items = [
            rng.choices(range(3), k=rng.randrange(12)) for _ in range(rng.randint(1, 5))
        ]
        item_ngrams = {
            ngram
            for item in items
            for length in range(13)
            for ngram in ngrams(item, length)
        }
        words = rng.choices(range(-1, 4), [1, 9, 9, 9, 1], k=40)
        longest = [
            max(n for n in range(end + 1) if tuple(words[end - n : end]) in item_ngrams)
            for end in range(1, 41)
        ]
        automaton = SuffixAutomaton.of(items)
        assert automaton.matcher().stream(np.array(words))[1].tolist() == longest
        assert len(automaton.links) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize(("automaton_bytes", "share"), [(1 << 20, 1.0), (60, 0.7)])
def test_hits_match_brute_force_ngram_search(
    spark, monkeypatch, ids_for, automaton_bytes, share
):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", automaton_bytes)
    rng = random.Random(8)

    def random_text(count):
        return "".join(
            rng.choice(["a", "B", "é", "d1"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(count)
        )

    items = [(rng.randrange(25), random_text(rng.randint(3, 12))) for _ in range(30)]
    items += [items[0], (None, "no id at all"), (30, None), (31, "?!"), (32, "One")]
    texts = [*(random_text(rng.randrange(40)) for _ in range(100)), *EDGE_CASE_TEXTS]
    texts += ["No id at all", "z " * 20_000 + items[0][1]]
    result = decontaminate(
        make_corpus(spark, texts, ids_for(texts)),
        make_df(spark, ITEMS_SCHEMA, items),
        5,
        share,
    )

    actual = collect_in_order(
        result, "n_words", "n_hit", "item_ids", "kept_text", "removed_spans"
    )
    for text, (n_words, n_hit, item_ids, kept_text, spans) in zip(
        texts, actual, strict=True
    ):
        words, hit_positions, hit_ids = reference_tokenize(text), set(), set()
        for item_id, item in items:
            length = min(5, math.ceil(share * len(reference_tokenize(item))))
            item_ngrams = set(ngrams(reference_tokenize(item), length))
            for start, ngram in enumerate(ngrams(words, length) if length else []):
                if ngram in item_ngrams:
                    hit_positions.update(range(start, start + length))
                    hit_ids.add(item_id)
        assert (n_words, n_hit, item_ids) == (
            len(words),
            len(hit_positions),
            sorted(map(str, hit_ids - {None})),
        )
        assert reference_tokenize(kept_text) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]
        assert kept_text == remove_spans(text, spans)


def test_rejects_document_with_high_coverage_or_new_hit_after_removal(spark):
    texts = ["Keep THIS: p q r. And this too", "p q r s", "x x x x p p q r q r", "p q"]
    result = decontaminate(
        make_corpus(spark, texts), make_df(spark, ITEMS_SCHEMA, [(1, "P q, r")])
    )
    assert collect_in_order(result, "rejected", "longest_match") == [
        (False, 3),
        (True, 3),
        (True, 3),
        (False, 2),
    ]
    assert collect_in_order(result, "kept_text")[0] == "Keep THIS: . And this too"


@pytest.mark.parametrize("items", [[], [(None, None)]])
def test_empty_benchmark_produces_no_hits(spark, items):
    result = decontaminate(
        make_corpus(spark, ["some words"]), make_df(spark, ITEMS_SCHEMA, items)
    )
    assert collect_in_order(result, "kept_text", "n_hit") == [("some words", 0)]
