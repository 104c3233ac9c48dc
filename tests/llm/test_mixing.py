"""Tests for raking (iterative proportional fitting) of token weights and weighted sampling."""

import random

import numpy as np
import pytest

import corpus_pipeline
from credit_signals.llm import queries
from credit_signals.llm.mixing import (
    TemperatureTarget,
    WeightedTarget,
    mix_documents,
    mix_report,
)
from tests.llm.conftest import DOCUMENT_SCHEMA, with_conflicting_columns
from tests.support.compare import assert_same_rows

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, lang string, topic int, size long"


@pytest.fixture
def corpus(table):
    rng = random.Random(2)
    sources = rng.choices(["web", "books", "code"], [6, 2, 1], k=6_000)
    langs = [
        rng.choices(["en", "de"], [5 if source == "web" else 2, 1])[0]
        for source in sources
    ]
    rows = [
        (n, *cell, rng.randrange(3), rng.randrange(1, 200))
        for n, cell in enumerate(zip(sources, langs))
    ]
    return table(SIZED_DOCUMENT_SCHEMA, rows)


def shares(mixed_pdf, group_column, weight_column="probability"):
    tokens = (
        (mixed_pdf["n_tokens"] * mixed_pdf[weight_column])
        .groupby(mixed_pdf[group_column].fillna(""))
        .sum()
    )
    return (tokens / tokens.sum()).to_dict()


def test_expected_and_sampled_tokens_match_target_marginals(corpus):
    targets = {
        "source": WeightedTarget({"web": 2, "books": 1, "code": 1}),
        "lang": TemperatureTarget(0),
        "topic": TemperatureTarget(1),
    }
    mixed_pdf = mix_documents(corpus, targets, "size").toPandas().assign(everything=1)
    expected_shares = {
        "source": {"web": 0.5, "books": 0.25, "code": 0.25},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": shares(mixed_pdf, "topic", "everything"),
    }
    for column, target in expected_shares.items():
        assert shares(mixed_pdf, column) == pytest.approx(target, abs=1e-4)
        assert shares(mixed_pdf, column, "selected") == pytest.approx(target, abs=0.04)
    assert mixed_pdf["probability"].max() == 1


def test_raking_many_cells_matches_dense_reference(corpus, nothing_fits):
    mixed_pdf = mix_documents(
        corpus,
        {"source": TemperatureTarget(0), "lang": TemperatureTarget(0)},
        "size",
        max_sweeps=2,
    ).toPandas()
    tokens = mixed_pdf.pivot_table("n_tokens", "source", "lang", "sum").to_numpy(float)
    raked = tokens.copy()
    for axis in (1, 0, 1, 0):
        raked /= raked.sum(axis, keepdims=True)
    weights = raked / tokens
    np.testing.assert_allclose(
        mixed_pdf.pivot_table("probability", "source", "lang"), weights / weights.max()
    )


def test_meets_token_budget_and_fully_samples_undersized_source(corpus):
    mixed_df = mix_documents(
        corpus,
        {"source": WeightedTarget({"web": 1, "code": 1, "absent": 5})},
        "size",
        token_budget=200_000,
    )
    report = {row["source"]: row for row in mix_report(mixed_df, "source").collect()}
    assert report["web"]["expected_tokens"] == pytest.approx(100_000)
    assert (
        report["code"]["selected_tokens"] == report["code"]["offered_tokens"] < 100_000
    )
    assert report["books"]["selected_tokens"] == 0


@pytest.mark.parametrize("stray", [("en", "own"), ("xx", "s0")])
def test_single_outlier_document_does_not_shrink_sample(spark, table, tmp_path, stray):
    rows = [(n, "word " * 400, "en", f"s{n % 2}") for n in range(2_000)] + [
        (2_000, "word " * 40, *stray)
    ]
    docs_df = table(DOCUMENT_SCHEMA, rows)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    table("vec_id long, label int", []).write.parquet(f"{tmp_path}/embeddings.parquet")
    mixed_pdf = queries.source_mix(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert np.average(
        mixed_pdf["probability"], weights=mixed_pdf["n_tokens"]
    ) == pytest.approx(0.5, abs=0.01)
    assert mixed_pdf["probability"][2_000] == pytest.approx(1, abs=0.01)
    assert (
        corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path)).count()
        == mixed_pdf["selected"].sum()
    )


def test_large_sources_cover_long_tail_shortfall(table):
    rows = [(0, "web", "en", 0, 900_000), (1, "books", "en", 0, 400_000)]
    rows += [(n, f"site {n}", "en", 0, 100) for n in range(2, 1_002)]
    mixed_df = mix_documents(
        table(SIZED_DOCUMENT_SCHEMA, rows),
        {"source": TemperatureTarget(0.5)},
        "size",
        least_share=0.5,
    )
    assert_same_rows(
        mixed_df.select("doc_id", "probability"),
        [(0, 0.4), (1, 0.6), *((n, 1.0) for n in range(2, 1_002))],
    )


def test_edge_cases_match_expected_regardless_of_partitioning(table):
    rows = [
        (1, "a", "en", 0, 10**12),
        (1, "a", "en", 0, 10**12),
        (None, "b", "en", 0, 10**12),
    ]
    rows += [
        (3, None, None, None, 10**12),
        (4, "", "", 0, 0),
        (5, "c", "en", 0, None),
        (6, "c", "en", 0, -4),
    ]
    docs_df = with_conflicting_columns(table(SIZED_DOCUMENT_SCHEMA, rows))
    mixed_df = mix_documents(docs_df, {"source": TemperatureTarget(0)}, "size")
    expected = [
        (1, 0.5),
        (1, 0.5),
        (None, 1.0),
        (3, 2 / 3),
        (4, 2 / 3),
        (5, 0.0),
        (6, 0.0),
    ]
    assert_same_rows(mixed_df.select("doc_id", "probability"), expected)
    assert_same_rows(
        mix_documents(docs_df.repartition(5), {"source": TemperatureTarget(0)}, "size"),
        mixed_df,
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        WeightedTarget({"web": -1})
