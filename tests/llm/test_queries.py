"""Tests for the predefined corpus queries and the corpus pipeline."""

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from credit_signals.llm import queries
from credit_signals.llm.sql import get_query_sql
from credit_signals.sources.workspace import materialize
from tests.llm import test_line_dedup, test_simhash
from tests.llm.conftest import DOCUMENT_SCHEMA, with_conflicting_columns
from tests.support.compare import assert_same_rows, assert_same_table, collect_rows
from tests.support.plans import get_physical_plan

JVM_ONLY_QUERIES = [
    queries.line_dedup,
    queries.source_mix,
    queries.url_verdicts,
    queries.license_scan,
]
PYTHON_WORKER_QUERIES = [
    queries.exact_dedup,
    queries.nearest_neighbours,
    queries.length_bucket_batches,
    queries.perplexity_quality,
    queries.token_length_histogram,
    queries.simhash_groups,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("query", [queries.line_dedup, queries.exact_dedup])
def test_exact_queries_match_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_query_sql(query.__name__)).to_arrow_table()
    assert_same_table(query(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES + PYTHON_WORKER_QUERIES)
def test_empty_input_returns_empty_result(spark, empty_corpus_dir, query):
    result_df = query(spark, empty_corpus_dir)
    assert result_df.collect() == []
    assert query in PYTHON_WORKER_QUERIES or not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_each_stage_processes_full_output_of_previous_stage(spark, sample_dir):
    stage_dfs = [queries.read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    *document_dfs, packed_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in document_dfs)
    assert all(df.where("n_chars != length(text)").isEmpty() for df in document_dfs)

    raw, filtered, cleaned, deduplicated, mixed = (
        collect_rows(df.select("doc_id", "text")) for df in document_dfs
    )
    assert set(filtered) < set(raw) and len(filtered) > 0.8 * len(raw)
    assert_same_rows(
        cleaned,
        [
            row[:2]
            for row in test_line_dedup.reference_line_dedup(
                filtered, queries.COMMON_LINE_MIN_DOCS
            )
        ],
    )
    canonical_ids = {
        min_doc_id
        for *_, min_doc_id in test_simhash.reference_simhash_clusters(cleaned)
    }
    assert_same_rows(deduplicated, [row for row in cleaned if row[0] in canonical_ids])
    assert set(mixed) < set(deduplicated) and len(mixed) > 0.2 * len(deduplicated)
    assert {row["doc_id"] for row in packed_df.collect()} == {
        doc_id for doc_id, _ in mixed
    }


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.keep_good_documents, [4, 5, 6, 7, 7, -8, 2**62, None, None]),
        (
            corpus_pipeline.remove_boilerplate,
            [1, 2, 3, 4, 5, 6, 7, 7, -8, 2**62, None, None],
        ),
        (corpus_pipeline.remove_near_duplicates, [1, 4, 5, -8, 2**62]),
        (corpus_pipeline.mix_sources, [1, 2, 3, 4, 5, 6, 7, 7, -8, 2**62]),
    ],
)
def test_stages_handle_edge_cases_and_preserve_schema(
    spark, table, odd_texts, empty_corpus_dir, stage, staying
):
    docs_df = with_conflicting_columns(
        table(
            f"{DOCUMENT_SCHEMA}, n_chars long",
            [(*row, None, None, None) for row in odd_texts],
        )
    )
    result_df = stage(spark, docs_df, empty_corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df.select("doc_id"), [(doc_id,) for doc_id in staying])


def test_pack_batches_handles_edge_cases(spark, table, odd_texts, empty_corpus_dir):
    docs_df = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, [(*row, None, None) for row in odd_texts])
    )
    first_pieces_df = corpus_pipeline.pack_batches(
        spark, docs_df, empty_corpus_dir
    ).where("piece = 0")
    assert_same_rows(
        first_pieces_df.selectExpr("doc_id", "batch_id IS NULL"),
        [(doc_id, not text) for doc_id, text in odd_texts],
    )
