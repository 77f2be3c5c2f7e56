import random
from collections import Counter

from docmart.llm.line_dedup import drop_common_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus, collect_in_order, lower


def test_drops_common_lines_from_all_documents_and_preserves_order(
    spark, as_if_large, ids_for
):
    rng = random.Random(5)
    line_pool = [
        "Menu",
        " menu\r",
        "\x0bMENU\x0c",
        "",
        " ",
        "É",
        "é",
        "menu ",
        *[f"line {n}" for n in range(150)],
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "only here\n" * 5,
        *["copied"] * 3,
        "\n".join(f"menu\nown {n}" for n in range(50_000)),
    ]

    def normalize(line):
        return lower(line).strip(" \t\n\x0b\x0c\r")

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(
        key for lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    kept_lines = [
        [line for line in lines if doc_freq[normalize(line)] < 3] for lines in doc_lines
    ]
    expected = [
        ("\n".join(kept), len(lines), len(lines) - len(kept))
        for lines, kept in zip(doc_lines, kept_lines)
    ]
    result = drop_common_lines(
        make_corpus(spark, texts, ids_for(texts)), min_documents=3
    )
    assert collect_in_order(result, "kept_text", "n_lines", "n_dropped") == expected
