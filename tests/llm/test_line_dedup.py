"""Tests for boilerplate line removal and the sorted runs that store its line counts."""

import random
import string
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from credit_signals.llm.line_dedup import (
    drop_common_lines,
    drop_common_lines_incremental,
)
from credit_signals.llm.line_runs import LineCountStore
from tests.llm.conftest import with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows

TEXT_SCHEMA = "doc_id long, text string"


def reference_line_dedup(rows, min_docs):
    def normalize(line):
        return line.strip(string.whitespace).encode().lower()

    doc_counts = Counter(
        key
        for _, text in rows
        for key in set(map(normalize, (text or "").split("\n")))
        if key
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if doc_counts[normalize(line)] < min_docs]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def test_edge_cases_match_brute_force_with_hot_key(table, odd_texts, nothing_fits):
    rng = random.Random(1)
    lines = [
        "Menu",
        " MENU\r",
        "menu\x0b",
        "",
        " ",
        "É",
        "é",
        "\u00a0menu",
        *(f"line {n}" for n in range(60)),
    ]
    rows = odd_texts + [
        (n, "\n".join(rng.choices(lines, k=4) + ["hot"] * (n % 3)))
        for n in range(10, 60)
    ]
    rows += [
        (10, "same id\nhot"),
        (None, "hot\n"),
        (99, "\n".join(f"line {n}" for n in range(30_000))),
    ]
    docs_df = with_conflicting_columns(table(TEXT_SCHEMA, rows))
    cleaned_df = drop_common_lines(docs_df, min_docs=3, batches=5)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_line_dedup(rows, 3),
    )


def test_repeated_line_counts_once_per_document(table):
    cleaned_df = drop_common_lines(
        table(TEXT_SCHEMA, [(1, "a\na\nb"), (2, "B")]), min_docs=2, batches=1
    )
    assert_same_rows(cleaned_df, [(1, "a\na", 3, 1), (2, "", 1, 1)])


def test_runs_are_sorted_compacted_and_stop_counting_common_lines(
    spark, table, tmp_path
):
    store = LineCountStore(spark, str(tmp_path), min_docs=2, fanout=2)
    for batch_id, hashes in enumerate(["dca", "ab", "ae", "bf", "acg"]):
        store.add(
            batch_id, table("line_hash string", [(line_hash,) for line_hash in hashes])
        )
    compacted_run, latest_run = store.live()
    assert (compacted_run[:3], latest_run[:3]) == ((2, 0, 3), (0, 4, 4))
    assert sorted(pq.read_table(latest_run.path)["line_hash"].to_pylist()) == ["c", "g"]
    for file in Path(compacted_run.path).glob("*.parquet"):
        stored_hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert stored_hashes == sorted(stored_hashes)
    assert_same_rows(store.common(), [("a",), ("b",), ("c",)])


def test_persisted_runs_tolerate_replays_and_partial_writes(spark, table, tmp_path):
    def process_batch(batch_id, text):
        store = LineCountStore(spark, str(tmp_path), min_docs=2)
        return collect_rows(
            drop_common_lines_incremental(
                table(TEXT_SCHEMA, [(batch_id, text)]), store, batch_id
            ).select("text")
        )

    assert (
        process_batch(0, "footer\nfirst")
        == process_batch(0, "footer\nfirst")
        == [("footer\nfirst",)]
    )
    (tmp_path / "level0-batches00000001-00000001-until2-stopped").mkdir()
    assert process_batch(1, "second\nfooter") == [("second",)]
    with pytest.raises(ValueError, match="batch 2 is due"):
        process_batch(3, "too early")
    with pytest.raises(ValueError, match="stopped counting"):
        LineCountStore(spark, str(tmp_path), min_docs=3)
