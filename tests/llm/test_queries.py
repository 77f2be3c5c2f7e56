"""Test the queries against their equivalent SQL and on empty tables, and the pipeline on synthetic cases."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from docmart.catalog import get_equivalent_sql
from docmart.llm import byte_bpe, queries
from docmart.session import written
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import CONFLICTING_COLUMNS, make_corpus, random_words

TABLES = ("documents", "labels", "benchmark", "conversations")
QUERIES_WITH_SQL = [
    queries.maximal_chats,
    queries.lines_deduplicated,
    queries.benchmark_overlap,
    queries.passages_deduplicated,
]
QUERIES_WITHOUT_SQL = [
    queries.token_round_trip,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.similarity_classes,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(get_equivalent_sql(query)).to_arrow_table()
    actual_df = query(spark, sample_dir)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, expected.to_pylist())


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert not rows(query(spark, str(tmp_path)))


def test_pipeline_removes_only_injected_bad_content(spark, tmp_path):
    rng = random.Random(14)

    def random_text(count=80):
        return " ".join(random_words(rng, count, 400))

    # The insults are synthetic test data.
    toxic = [
        f"{random_text(20)} dimwit {random_text(9)} numbskull {random_text(9)} dimwit {random_text(20)}"
        for _ in range(40)
    ]
    clean = [random_text() for _ in range(100)]
    unique_lines = [random_text() for _ in range(10)]
    item = random_text(25)
    prefix, suffix = random_text(), random_text()
    cases = [(text, text) for text in clean] + [(text, None) for text in toxic]
    cases += [(f"Accept all cookies\n{line}", line) for line in unique_lines]
    cases += [(clean[0], None), (clean[1] + " more", None), (None, ""), ("", None)]
    cases += [(f"{prefix} {item} {suffix}", f"{prefix}  {suffix}"), (item, None)]
    make_corpus(spark, [text for text, _ in cases], range(len(cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": range(130), "toxic": [0] * 100 + [1] * 30}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )

    decoded_df = byte_bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)), queries.load_default_ranks()
    )
    expected = [
        (doc_id, kept_text.encode())
        for doc_id, (_, kept_text) in enumerate(cases)
        if kept_text is not None
    ]
    assert_rows_equal(decoded_df.select("doc_id", "decoded"), expected)


@pytest.mark.parametrize(
    "stage", [function for _, function in corpus_pipeline.STAGES[:-1]]
)
def test_stage_preserves_input_columns_for_edge_case_documents(
    spark, sample_dir, stage
):
    texts = [
        None,
        "",
        *[f"stock line\nown line {number}" for number in range(10)],
        "twice",
        "twice",
    ]
    result_cols = ["toxicity", "kept_text", "n_dropped", "is_first", "rejected"]
    df = make_corpus(spark, texts, [None, *range(11), 20, 20])
    df = written(
        df.selectExpr(
            "*",
            "bigint(length(text)) AS n_chars",
            *[f"'{n}' AS {n}" for n in result_cols],
        )
    )
    output_df = stage(spark, df, sample_dir)
    assert output_df.dtypes == df.dtypes and len(actual := rows(output_df)) >= 12
    assert all(
        row[name] == name
        for row in actual
        for name in result_cols + CONFLICTING_COLUMNS
    )
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in actual
    )
