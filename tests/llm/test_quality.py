import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docmart.llm import queries
from docmart.llm.quality import fit_quality, add_text_metrics
from tests.helpers import assert_rows_equal, dataset, make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_in_order,
    random_words,
    ngrams,
    words_of,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = ngrams(words, 5)
    counts = Counter(windows)
    n_repeated = len(
        {
            start + i
            for start, window in enumerate(windows)
            if counts[window] > 1
            for i in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_text_metrics_match_python_reference(spark, ids_for):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(["a ", "é ", "#\n", "\n", " \n"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, *texts[:5], " ".join(random_words(rng, 200_000, 12))]
    assert collect_in_order(
        add_text_metrics(make_corpus(spark, texts, ids_for(texts))), *COUNT_COLUMNS
    ) == list(map(counted, texts))


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 0), (None, 0), (0, None)]])
def test_falls_back_to_rules_without_both_label_classes(spark, labels):
    documents_df = make_corpus(
        spark, [" ".join(random_words(random.Random(0), 30)), None], [0, 1]
    )
    scored_df = fit_quality(
        documents_df, make_df(spark, "doc_id long, quality int", labels)
    ).judge(documents_df)
    assert collect_in_order(scored_df, "kept") == [True, False]


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    documents_df, labels_df = (
        queries.table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    model = fit_quality(documents_df, labels_df.filter(~is_held_out))
    test_df = documents_df.join(
        labels_df.filter(is_held_out).withColumnRenamed("quality", "good"), "doc_id"
    )
    predictions = rows(
        model.judge(test_df).filter("NOT base_failed").select("good", "kept", "quality")
    )
    confusion = Counter((row["good"], row["kept"]) for row in predictions)
    assert (
        confusion[0, False] > 10 * confusion[0, True]
        and confusion[1, True] > 200 * confusion[1, False]
    )
    assert (
        sum((row["quality"] - row["good"]) ** 2 for row in predictions)
        / len(predictions)
        < 0.01
    )
    assert all(
        0 <= prob <= 1
        for prob in collect_in_order(
            model.judge(make_corpus(spark, EDGE_CASE_TEXTS)), "quality"
        )
    )


def test_quality_verdicts(spark, sample_dir):
    result = rows(queries.quality_verdicts(spark, sample_dir))
    assert all(
        row.pop("kept") == (row.pop("quality") >= 0.5 and not row["base_failed"])
        for row in result
    )
    assert_rows_equal(
        result,
        [
            (row["doc_id"], *counted(row["text"]))
            for row in dataset(sample_dir, "documents")
        ],
    )
