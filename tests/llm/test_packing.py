"""Tests for length bucketing and padded batch construction."""

from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from credit_signals.llm.packing import (
    build_padded_batches,
    optimal_bucket_boundaries,
    plan_batches,
)
from credit_signals.llm.tokenizer import Tokenizer, token_lengths
from tests.llm.conftest import generate_text, with_conflicting_columns
from tests.support.compare import collect_rows


def total_padded_length(histogram, boundaries):
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=10
    ),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = optimal_bucket_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert total_padded_length(histogram, boundaries) == min(
        total_padded_length(histogram, [*inner, max_length]) for inner in candidates
    )


def test_assigns_each_token_once_to_full_batches_within_budget(table, nothing_fits):
    rows = [(n, 17 if n % 3 == 0 else n * 37 % 90 + 1) for n in range(300)]
    rows += [
        (300, 5_000),
        (301, 0),
        (302, None),
        (303, -1),
        (None, 9),
        (304, 128),
        (304, 128),
    ]
    lengths_df = with_conflicting_columns(table("doc_id long, n_tokens long", rows))
    plan_pdf = plan_batches(
        lengths_df, n_buckets=4, max_length=64, token_budget=200
    ).toPandas()
    assert sorted(plan_pdf.loc[plan_pdf["batch_id"].isna(), "doc_id"]) == [
        301,
        302,
        303,
    ]
    assert plan_pdf["n_tokens"].sum() == sum(max(length or 0, 0) for _, length in rows)
    assert sorted(plan_pdf.loc[plan_pdf["doc_id"] == 300, "first_token"]) == list(
        range(0, 5_000, 64)
    )

    assigned_pdf = plan_pdf.dropna(subset="batch_id")
    histogram = assigned_pdf["n_tokens"].value_counts().to_dict()
    assert (assigned_pdf["n_tokens"] <= assigned_pdf["padded_length"]).all()
    assert assigned_pdf["padded_length"].sum() == total_padded_length(
        histogram, optimal_bucket_boundaries(histogram, 4)
    )
    assert sorted(set(assigned_pdf["batch_id"])) == list(
        range(assigned_pdf["batch_id"].nunique())
    )
    for length, bucket in assigned_pdf.groupby("padded_length"):
        *full_batches, last_batch = [
            sorted(slots) for _, slots in bucket.groupby("batch_id")["slot"]
        ]
        assert all(slots == list(range(int(200 // length))) for slots in full_batches)
        assert (
            last_batch == list(range(len(last_batch)))
            and len(last_batch) * length <= 200
        )


def test_padded_batches_round_trip_document_tokens(spark, table):
    docs_df = table(
        "doc_id long, text string",
        [(n, generate_text(n, n * 3)) for n in range(25)] + [(25, None)],
    )
    tokenizer = Tokenizer(spark)
    plan_df = plan_batches(
        token_lengths(docs_df, tokenizer), n_buckets=3, max_length=50, token_budget=120
    )
    batches = {
        row["batch_id"]: row
        for row in build_padded_batches(plan_df, docs_df, tokenizer).collect()
    }
    tokens_by_doc = {n: [] for n in range(26)}
    for assignment in plan_df.dropna().orderBy("doc_id", "piece").collect():
        tokens = batches[assignment["batch_id"]]["input_ids"][assignment["slot"]]
        length = assignment["n_tokens"]
        assert tokens[length:] == [tokenizer.first_free_id] * (
            assignment["padded_length"] - length
        )
        tokens_by_doc[assignment["doc_id"]] += tokens[:length]
    assert tokens_by_doc == dict(
        collect_rows(docs_df.select("doc_id", tokenizer.encode("text")))
    )
