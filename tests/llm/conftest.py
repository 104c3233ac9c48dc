"""Shared fixtures and helpers for the corpus operator tests."""

import random
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from credit_signals.llm.joins import MAX_BROADCAST_ROWS
from tests.conftest import LOW_THRESHOLD_CONF

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "doc",
    "digest",
    "shard",
    "words",
    "tokens",
    "level",
    "levels",
    "cell",
    "weight",
    "fingerprint",
    "root",
    "host",
    "bad",
    "role",
    "perplexity",
    "kept",
    "count",
    "position",
    "line_hash",
    "bucket",
    "vector",
    "score",
    "rank",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text from a Markov chain in which each word has a few likely successors."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(n_words):
        word_id = (
            (word_id * 7 + rng.randrange(6)) % 97
            if rng.random() < 0.8
            else rng.randrange(300)
        )
        words.append(f"w{word_id}")
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or require quoting."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "dotted.name"], lit("extra"))
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture
def nothing_fits(configure: Callable[[dict[str, str]], None]) -> None:
    """Lower the thresholds so that a few rows exercise the hot-key and non-broadcast code paths."""
    configure(LOW_THRESHOLD_CONF | {MAX_BROADCAST_ROWS.key: "1"})


@pytest.fixture
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Edge-case (ID, text) rows: nulls, blanks, a very long text, duplicate texts and rows, and non-ASCII text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, generate_text(4, 70_000)),
        (5, "One two"),
        (6, "one TWO"),
        (7, "One two"),
        (7, "One two"),
        (-8, "ÉCOLE \u00a0école \u212a 🙂\x00"),
        (2**62, generate_text(9, 40)),
        (None, generate_text(9, 40)),
        (None, "only without an id"),
    ]
