import random
from collections import Counter, defaultdict
from itertools import compress

import pyarrow as pa
import pytest

from docmart.llm import chosen_path, jaccard_join, queries
from docmart.llm.chosen_path import ChosenPathSearch
from docmart.llm.jaccard_join import join_similar
from tests.helpers import assert_rows_equal, dataset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_in_order,
    lower,
    random_words,
    ngrams,
    words_of,
)


def brute_force_clusters(texts):
    """Return (lowest index in cluster, link count) for each text by comparing all pairs that share a shingle."""
    sets = [
        set(ngrams(words, 5)) or {tuple(words)}
        for words in map(words_of, map(lower, texts))
    ]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    links = []
    for current in sets:
        overlaps = Counter(
            other for shingle in current for other in inverted_index[shingle]
        )
        links.append(
            [
                other
                for other, n in overlaps.items()
                if 5 * n >= 4 * (len(current) + len(sets[other]) - n)
            ]
        )
    labels = list(range(len(texts)))
    while labels != (
        new_labels := [min(labels[other] for other in neighbors) for neighbors in links]
    ):
        labels = new_labels
    return [(label, len(neighbors) - 1) for label, neighbors in zip(labels, links)]


def edited(rng, words, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return words


def test_links_and_clusters_match_brute_force(
    spark, as_if_large, small_buckets, monkeypatch
):
    monkeypatch.setattr(chosen_path, "TASK_SETS", 60)
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 16)
    rng = random.Random(9)
    original = random_words(rng, 200)
    passage = random_words(rng, 60)
    chain = random_words(rng, 400)
    short = random_words(rng, 9)
    documents = [edited(rng, original, rng.randrange(8)) for _ in range(120)]
    documents += [passage + random_words(rng, rng.randrange(60)) for _ in range(100)]
    documents += [chain[start : start + 100] for start in range(0, 300, 10)]
    # Boundary cases: a Jaccard similarity of 4/5 meets the threshold, while 3/4 does not.
    documents += [
        short,
        short[:8],
        short[:7],
        *(random_words(rng, 30) for _ in range(50)),
    ]
    texts = [
        *map(" ".join, documents),
        *EDGE_CASE_TEXTS,
        " ".join(original).replace("w", "W").replace(" ", "\n"),
    ]
    result = join_similar(
        make_corpus(spark, texts, range(len(texts))), ChosenPathSearch(bucket_size=24)
    )
    assert collect_in_order(result, "class_id", "n_links") == brute_force_clusters(
        texts
    )


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("Two blocks were compared.")

    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(jaccard_join, "_compare_blocks", fail_if_called)
    rng = random.Random(12)
    # The original is not in the corpus, and the similarity between copies is only just above the threshold.
    original = random_words(rng, 200)
    texts = [" ".join(edited(rng, original, 2)) for _ in range(150)]
    result = join_similar(make_corpus(spark, texts, range(len(texts))))
    assert (
        collect_in_order(result, "class_id", "n_links")
        == brute_force_clusters(texts)
        == [(0, 149)] * 150
    )


@pytest.mark.parametrize("voters", [1, 2, 5, 80])
def test_texts_near_centroid_are_all_linked_for_any_sample_size(voters):
    rng = random.Random(13)
    original = random_words(rng, 150)
    variants = [
        edited(rng, original[rng.randrange(15) :], rng.randrange(4)) for _ in range(80)
    ]
    texts = [" ".join(original)] * 2 + [
        " ".join(words + random_words(rng, rng.randrange(15))) for words in variants
    ]
    centroid = jaccard_join._compute_centroid(
        5, pa.table({"cluster": [0] * voters, "text": texts[:voters]})
    )["centre"]
    in_core = jaccard_join._is_near_centroid(
        0.8, 5, pa.array(centroid * len(texts)), pa.array(texts)
    )["in_core"]
    core = list(compress(texts, in_core))
    assert 2 < len(core) < len(texts) and brute_force_clusters(core) == [
        (0, len(core) - 1)
    ] * len(core)


def test_texts_without_shared_shingles_are_not_near_centroid():
    texts = pa.array(["one", "two", ""])
    centroid = jaccard_join._compute_centroid(
        5, pa.table({"cluster": [0] * 3, "text": texts})
    )["centre"]
    assert not jaccard_join._is_near_centroid(0.8, 5, pa.array(centroid * 3), texts)[
        "in_core"
    ].any()


def test_one_representative_per_cluster_with_duplicate_rows_and_long_texts(spark):
    long_words = random_words(random.Random(10), 200_000)
    texts = [
        "same",
        "same",
        "other",
        None,
        "",
        " ".join(long_words),
        " ".join(long_words[1_000:]),
    ]
    documents_df = make_corpus(spark, texts, [1, 1, 1, None, None, 3, 2])
    result = collect_in_order(
        join_similar(documents_df), "class_id", "n_links", "is_first"
    )
    class_ids = [class_id for class_id, _, _ in result]
    assert [
        (class_ids.index(class_id), n_links) for class_id, n_links, _ in result
    ] == brute_force_clusters(texts)
    assert (
        sorted(class_id for class_id, _, is_first in result if is_first)
        == sorted(set(class_ids))
        and result[-1][2]
    )


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_meets_target_recall_at_similarity_threshold(spark, monkeypatch, recall):
    monkeypatch.setattr(chosen_path, "PLANNED_DEPTH", 1)
    rng = random.Random(11)
    texts = [
        " ".join(words[:length])
        for words in (random_words(rng, 54) for _ in range(500))
        for length in (54, 44)
    ]
    link_counts = collect_in_order(
        join_similar(make_corpus(spark, texts), ChosenPathSearch(recall=recall)),
        "n_links",
    )
    assert (
        set(link_counts) <= {0, 1}
        and sum(link_counts) / len(link_counts) >= recall - 0.003
    )


def test_deeper_buckets_need_more_runs():
    search = ChosenPathSearch()
    assert (
        search.reached_recall([1] * 6)
        > search.recall
        > search.reached_recall([8] * 6)
        > search.reached_recall([])
    )


def test_similarity_classes(spark, sample_dir):
    ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in dataset(sample_dir, "documents")
        )
    )
    expected = [
        (doc_id, ids[label], n_links)
        for doc_id, (label, n_links) in zip(ids, brute_force_clusters(texts))
    ]
    assert_rows_equal(queries.similarity_classes(spark, sample_dir), expected)
