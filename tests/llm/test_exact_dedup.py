"""Tests for exact deduplication and its minimal perfect hash."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import GroupedData

from credit_signals.llm.exact_dedup import (
    DigestIndex,
    find_exact_duplicates,
    text_digests,
)
from credit_signals.llm.perfect_hash import PerfectHash
from tests.llm.conftest import with_conflicting_columns
from tests.support.compare import assert_same_rows

TEXT_SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 64, 50_000])
def test_hash_is_minimal_perfect_and_compact(n_keys):
    keys = np.zeros((n_keys, 4), np.uint64)
    keys[:, 3] = np.arange(n_keys)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 8 * len(perfect_hash.bits) <= 3.5 * n_keys + 256


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_edge_cases_match_brute_force_with_hot_key(table, odd_texts, nothing_fits):
    rows = odd_texts + [
        (n * 2**54, f"text {n % 70}" if n % 3 else "hot") for n in range(10, 200)
    ]
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    result_df = find_exact_duplicates(
        with_conflicting_columns(table(TEXT_SCHEMA, rows)), shard_slots=2
    )
    assert_same_rows(result_df.drop("in_history"), expected)


def test_reloaded_history_takes_precedence_without_false_positives(
    spark, table, tmp_path
):
    old_df = table(TEXT_SCHEMA, [(n, f"text {n}") for n in range(500)])
    DigestIndex.build(text_digests(old_df), shard_slots=100).shards.write.parquet(
        path := str(tmp_path / "index")
    )
    new_df = table(
        TEXT_SCHEMA, [(10_000 + n, f"text {n % 2_000}") for n in range(4_000)]
    )
    result_df = find_exact_duplicates(new_df, DigestIndex(spark.read.parquet(path)))
    expected = [
        (
            (10_000 + n, text_id, False, True)
            if (text_id := n % 2_000) < 500
            else (10_000 + n, 12_000 + text_id, n > text_id, False)
        )
        for n in range(4_000)
    ]
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "kept", "in_history"), expected
    )


def test_max_id_is_aggregated_only_for_texts_not_in_history(table, monkeypatch):
    history = DigestIndex.build(text_digests(table(TEXT_SCHEMA, [(1, "old")])))
    aggregated_ids, original_agg = [], GroupedData.agg

    def spy_agg(grouped, *columns):
        if any("max(id)" in str(column) for column in columns):
            aggregated_ids.extend(row["id"] for row in grouped._df.collect())
        return original_agg(grouped, *columns)

    monkeypatch.setattr(GroupedData, "agg", spy_agg)
    result_df = find_exact_duplicates(
        table(TEXT_SCHEMA, [(2, "old"), (3, "old"), (4, "new"), (5, "new")]), history
    )
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "group_size"),
        [(2, 1, 2), (3, 1, 2), (4, 5, 2), (5, 5, 2)],
    )
    assert sorted(aggregated_ids) == [4, 5]


def test_extending_history_preserves_existing_keep_ids(table, odd_texts):
    crawls = [
        [],
        [(n, f"text {n}") for n in range(10, 90)],
        [(n, f"text {n % 150}") for n in range(100, 400)],
    ]
    history, keep_ids = DigestIndex.build(text_digests(table(TEXT_SCHEMA, []))), {}
    for crawl in [*crawls, odd_texts]:
        history = history.extended(
            text_digests(table(TEXT_SCHEMA, crawl)), shard_slots=20
        )
        rows_with_id = sorted(
            (doc_id, text or "") for doc_id, text in crawl if doc_id is not None
        )
        keep_ids = {text: doc_id for doc_id, text in rows_with_id} | keep_ids
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for text, doc_id in keep_ids.items()
    ]
    assert_same_rows(history.entries().selectExpr("id", "lower(hex(digest))"), expected)
    result_df = find_exact_duplicates(
        table(
            TEXT_SCHEMA,
            [(900, "text 10"), (901, "text 149"), (902, None), (903, "new")],
        ),
        history,
    )
    assert_same_rows(
        result_df.select("doc_id", "keep_id"),
        [(900, 10), (901, 299), (902, 2), (903, 903)],
    )
