"""Test the queries against their reference SQL, and the pipeline on synthetic documents."""

from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from sensorgrid import plain_sql
from sensorgrid.llm import queries
from sensorgrid.runtime import materialize, create_local_df
from tests.llm.corpora import CONFLICTING_COLUMNS, create_documents_df, generate_text
from tests.support import assert_tables_equal, collect_rows, prefetch_job_results

QUERIES_WITH_SQL = [
    "benchmark_overlap",
    "similar_documents",
    "best_inner_products",
    "repeated_passages",
    "url_verdicts",
]


@pytest.fixture(scope="module")
def query_results(request, spark, small_dir):
    yield from prefetch_job_results(
        request, lambda job: getattr(queries, job)(spark, small_dir).toArrow()
    )


@pytest.mark.parametrize("job", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(job, query_results, small_dir):
    connection = duckdb.connect(config={"temp_directory": ""})
    for table in ("documents", "benchmark", "embeddings", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{Path(small_dir, table)}.parquet'"
        )
    expected = connection.sql(plain_sql.load_statement(job)).to_arrow_table()
    assert_tables_equal(query_results[job].result(), expected)


def write_tables(spark, output_dir, rows, benchmark_items):
    tables = {
        "documents": create_documents_df(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "benchmark": create_local_df(
            spark, enumerate(benchmark_items), "item_id bigint, text string"
        ),
        "labels": create_local_df(spark, [], "doc_id bigint, toxic int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")


def test_each_stage_applies_its_filter_and_preserves_clean_documents(spark, tmp_path):
    clean_text = generate_text(1, 900)
    benchmark_item = generate_text(2, 20)
    # The insult and the password are synthetic test data.
    texts = {
        1: clean_text,
        2: f"{clean_text} more",
        3: "you stupid idiot",
        4: f"{generate_text(3, 50)} {benchmark_item}",
    }
    texts |= {
        5: benchmark_item,
        6: "my password=0123456789abcdef is safe",
        7: None,
        8: "",
        None: "no id",
    }
    texts[9] = generate_text(9, 60_000)
    write_tables(spark, tmp_path, [*texts.items(), (1, clean_text)], [benchmark_item])
    expected_changes = {
        "toxicity": ([3], {}),
        "near_duplicates": ([2], {}),
        "decontamination": ([5], {4: f"{generate_text(3, 50)} "}),
        "secrets": ([], {6: "my password=[SECRET] is safe"}),
    }
    docs_df = queries.read_corpus_table(spark, str(tmp_path), "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        dropped_ids, edited_texts = expected_changes[name]
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | edited_texts
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        lengths = {
            doc_id: None if text is None else len(text)
            for doc_id, text in texts.items()
        }
        assert set(collect_rows(docs_df)) == {
            (doc_id, texts[doc_id], *CONFLICTING_COLUMNS, lengths[doc_id])
            for doc_id in texts
        }, name
    assert docs_df.count() == len(texts)
    pieces_df = pack_stage(spark, docs_df, str(tmp_path))
    assert {doc_id for (doc_id,) in collect_rows(pieces_df.select("doc_id"))} == set(
        texts
    )
    assert_tables_equal(corpus_pipeline.run(spark, str(tmp_path)), pieces_df)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
