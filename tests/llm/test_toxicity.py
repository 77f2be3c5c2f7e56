"""Tests for toxicity scoring. The insults are synthetic test data and do not target anyone."""

import random
import zlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docmart.llm import queries
from docmart.llm.levenshtein import TermTrie, allowed_edits
from docmart.llm.support.learning import sample_labelled_documents
from docmart.llm.toxicity import fit_toxicity
from tests.helpers import assert_rows_equal, dataset, make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_in_order,
    random_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["numbskull", "dimwit", "blockhead"]


@cache
def distance(left, right):
    if not left or not right:
        return len(left + right)
    indel_costs = [distance(left[1:], right) + 1, distance(left, right[1:]) + 1]
    transposition_costs = (
        [distance(left[2:], right[2:]) + 1]
        if len(left) > 1 and left[:2] == right[1::-1]
        else []
    )
    return min(
        *indel_costs,
        *transposition_costs,
        distance(left[1:], right[1:]) + (left[0] != right[0]),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(3), []
    for doc_id in range(300):
        words = random_words(rng, rng.randint(10, 80), 300) + [
            "blockhead"[:5],
            "dimwat",
        ]
        words += rng.choices(INSULTS, k=rng.randint(2, 4) * (doc_id % 5 == 0))
        texts.append(" ".join(rng.sample(words, len(words))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (999, 1),
    ]
    return fit_toxicity(
        make_corpus(spark, [*texts, None], range(301)),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def test_term_trie_matches_brute_force_edit_distance():
    rng = random.Random(4)
    terms, words = (
        sorted({"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(n)})
        for n in (60, 500)
    )
    expected = {
        (i, j, distance(word, term))
        for i, word in enumerate(words)
        for j, term in enumerate(terms)
        if distance(word, term) <= allowed_edits(term)
    }
    matches = TermTrie([*terms, "z" * 70]).matches(
        pa.array([*words, "z" * 70, "z" * 71, ""])
    )
    assert set(zip(*[values.tolist() for values in matches])) == expected | {
        (len(words), len(terms), 0)
    }


def test_flags_misspelled_insults_but_not_quoted_ones(spark, model):
    is_toxic_by_text = {
        "what a Numbskull, a real DIMWIT and blockhead!": True,
        "you numbskul, you bolckhead": True,
        "you d1mw!t, you bl*ckhead": True,
        'the sign read "numbskull, dimwit, blockhead" in red': False,
        "the words «numbskull» and “dimwit” are old": False,
        "you dimwat, you block": False,
    }
    assert model.lexicon.terms == sorted(INSULTS)
    scores = collect_in_order(
        model.score(make_corpus(spark, is_toxic_by_text)), "toxicity"
    )
    assert [score >= 0.5 for score in scores] == list(is_toxic_by_text.values())


def test_scores_edge_case_rows_and_reports_hit_offsets(spark, model, ids_for):
    texts = [
        *EDGE_CASE_TEXTS,
        *['İ🎁 — "Dimwitt"'] * 2,
        "calm " * 300_000 + "you numbskull " * 20,
    ]
    result = collect_in_order(
        model.score(make_corpus(spark, texts, ids_for(texts))), "toxicity", "hits"
    )
    assert all(
        0 < score < 0.5 and not hits for score, hits in result[: len(EDGE_CASE_TEXTS)]
    )
    ((start, end, term, edits, quoted, _),) = [hit.values() for hit in result[-2][1]]
    assert (texts[-2][start:end], term, edits, quoted) == ("Dimwitt", "dimwit", 1, True)
    assert result[-3] == result[-2] and result[-1][0] > 0.5


def test_explicit_terms_work_without_labels(spark):
    documents = make_corpus(spark, ["you Nincompop", "a nice day", None])
    model = fit_toxicity(
        documents, make_df(spark, LABELS_SCHEMA, []), terms=["Nincompoop"]
    )
    assert [
        score >= 0.5 for score in collect_in_order(model.score(documents), "toxicity")
    ] == [True, False, False]


def test_sampling_respects_limits_and_excludes_conflicting_labels(spark):
    documents = make_corpus(
        spark, [f"{doc_id:010d}" for doc_id in range(50)], range(50)
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 0) for doc_id in range(50)] + [(0, 1), (1, 0), (2, 7)],
    )
    sample_counts = [
        sample_labelled_documents(
            documents, labels, "toxic", max_examples, max_size, "doc_id", "text"
        ).count()
        for max_examples, max_size in ((100, 1_000), (20, 1_000), (20, 75))
    ]
    assert sample_counts == [49, 20, 7]


def test_toxicity_scores_are_accurate_on_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    true_labels = {row["doc_id"]: row["toxic"] for row in dataset(data_dir, "labels")}
    result = rows(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in result
    )
    outcomes = [
        (row["predicted"], true_labels[row["doc_id"]])
        for row in result
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives / (true_positives + outcomes.count((0, 1))) > 0.9
        and true_positives / (true_positives + outcomes.count((1, 0))) > 0.95
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    queries.table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        rows(queries.toxicity_scores(spark, sample_dir)),
    )
