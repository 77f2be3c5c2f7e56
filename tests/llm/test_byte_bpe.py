import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from docmart.llm import byte_bpe, queries
from docmart.llm.pre_tokens import PATTERN, pre_tokenize
from tests.helpers import assert_rows_equal, column, dataset, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_in_order,
    random_words,
    sha256,
)

TEXT_FRAGMENTS = [*"'' stmd\n\t1²é漢🎁!  \x85\x1c\0", "re", "ve", "ll", "  "]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=20)


@pytest.fixture(scope="module")
def ranks():
    return queries.load_default_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_pre_tokenize_matches_regex(texts):
    words, offsets = pre_tokenize(pa.array(texts))
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


def test_merge_bytes_matches_tiktoken_and_handles_long_words(ranks, library):
    rng = random.Random(0)
    for word in [
        "a" * 301,
        *(
            "".join(rng.choices("aabeinstß", k=rng.randint(1, 40)))
            for _ in range(2_000)
        ),
    ]:
        assert byte_bpe.merge_bytes(word.encode(), ranks) == library.encode_ordinary(
            word
        )
    assert (
        library.decode_bytes(byte_bpe.merge_bytes(b"ab" * 100_000, ranks))
        == b"ab" * 100_000
    )


@pytest.mark.parametrize("frequent_words", [0, 40])
def test_token_ids_are_independent_of_broadcast_size(
    spark, ranks, library, ids_for, frequent_words
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *["same text"] * 3,
        " ".join(random_words(rng, 50_000)),
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(100)]
    encoded_df = byte_bpe.encode(
        make_corpus(spark, texts, ids_for(texts)), ranks, frequent_words
    )
    expected = [
        (library.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert (
        collect_in_order(byte_bpe.decode(encoded_df, ranks), "token_ids", "decoded")
        == expected
    )


def test_unknown_ids_decode_to_replacement_character(spark, ranks):
    df = make_df(
        spark,
        "token_ids array<long>",
        [([ranks[b"a"], None, -1, 10**12],), (None,), ([],)],
    )
    assert sorted(column(byte_bpe.decode(df, ranks), "decoded")) == [
        b"",
        b"",
        "a���".encode(),
    ]


def test_token_round_trip(spark, sample_dir, library):
    expected = []
    for document in dataset(sample_dir, "documents"):
        ids = library.encode_ordinary(document["text"])
        expected.append(
            (
                document["doc_id"],
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(document["text"]),
            )
        )
    assert_rows_equal(queries.token_round_trip(spark, sample_dir), expected)
