import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from docmart.llm import queries
from docmart.llm.language_model import FALLBACK_DISCOUNTS, fit_language_model
from tests.helpers import assert_rows_equal, dataset, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_in_order,
    lower,
    ngrams,
    words_of,
)

START, END = object(), object()


class ReferenceKneserNeyModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.uses = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.counts = Counter()
        self.totals = Counter()
        self.freed = defaultdict(float)
        self.discounts = {}
        for length in range(order, 0, -1):
            self.discounts[length] = discounts = self.estimate(Counter(counts.values()))
            for ngram, count in counts.items():
                self.counts[ngram] = count - discounts[min(count, 3)]
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += discounts[min(count, 3)]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(count_freq):
        if not all(count_freq[count] for count in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        discounts = [
            c
            - (c + 1)
            * count_freq[1]
            / (count_freq[1] + 2 * count_freq[2])
            * count_freq[c + 1]
            / count_freq[c]
            for c in (1, 2, 3)
        ]
        return (0, *discounts) if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def grams(self, text):
        return ngrams(
            [START] * (self.order - 1) + words_of(lower(text)) + [END], self.order
        )

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.uses) + 1)
        )
        total = self.totals[ngram[:-1]]
        return (
            (self.counts[ngram] + self.freed[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def scores(self, text):
        grams = self.grams(text)
        smoothed_total = self.uses.total() + 0.1 * (len(self.uses) + 1)
        counts = [self.uses[ngram[-1]] for ngram in grams]
        base_score = sum(math.log10((count + 0.1) / smoothed_total) for count in counts)
        return (
            len(grams),
            sum(map(bool, counts)),
            base_score,
            sum(math.log10(self.chance(ngram)) for ngram in grams),
        )


def generate_sentences(seed, count):
    rng = random.Random(seed)
    lengths = [rng.randint(0, 30) for _ in range(count)]
    return [
        " ".join(f"{rng.choice('wW')}{int(rng.paretovariate(0.5))}" for _ in range(n))
        for n in lengths
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, small_buckets, order):
    train_texts = [*generate_sentences(0, 300), *EDGE_CASE_TEXTS, *["a b a b a b"] * 3]
    texts = [*train_texts[-40:], *generate_sentences(1, 40), "w1 w2 " * 10_000]
    reference = ReferenceKneserNeyModel(train_texts, order)
    model = fit_language_model(make_corpus(spark, train_texts), order)
    assert any(
        discounts != FALLBACK_DISCOUNTS for discounts in reference.discounts.values()
    )
    result = model.score(make_corpus(spark, texts, [None] * len(texts)))
    for actual, text in zip(
        collect_in_order(result, "n_tokens", "n_known", "base_score", "score"),
        texts,
        strict=True,
    ):
        assert actual == pytest.approx(reference.scores(text), rel=1e-9)


def test_reference_probabilities_sum_to_one_for_any_context():
    reference = ReferenceKneserNeyModel(generate_sentences(0, 300), 3)
    for context in [
        (START, START),
        ("w1", "w1"),
        ("unseen", "w2"),
        ("unseen", "unseen"),
    ]:
        assert sum(
            reference.chance((*context, word)) for word in [*reference.uses, "unseen"]
        ) == pytest.approx(1)


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    scored_df = fit_language_model(make_corpus(spark, [])).score(
        make_corpus(spark, ["two words", None])
    )
    assert collect_in_order(
        scored_df, "n_tokens", "n_known", "score", "perplexity"
    ) == [(3, 0, 0, 1), (1, 0, 0, 1)]


def test_language_model_scores(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in dataset(sample_dir, "documents")}
    held_out = {key: zlib.crc32(b"%d" % key) % 10 == 0 for key in texts}
    reference = ReferenceKneserNeyModel(
        [text for key, text in texts.items() if not held_out[key]], 3
    )
    scores = {key: reference.scores(text) for key, text in texts.items()}
    n_train_tokens = reference.uses.total()
    result = rows(queries.language_model_scores(spark, sample_dir).drop("perplexity"))
    assert_rows_equal(
        result,
        [
            (key, held_out[key], *stats[:2], n_train_tokens, *stats[2:])
            for key, stats in scores.items()
        ],
    )
    assert (
        sum(row["score"] - row["base_score"] for row in result if row["held_out"]) > 0
    )
