"""Helpers for inspecting job output files and injecting mid-job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Spark never reuses a file name, so equal sets mean nothing was rewritten."""
    return set(directory.rglob("part-*.parquet"))


@contextmanager
def stopped_at(function: str) -> Iterator[None]:
    """Patch the function at the given dotted path to simulate a lost cluster, and assert that the block raises."""
    with mock.patch(
        function, side_effect=ConnectionError("cluster lost")
    ), pytest.raises(ConnectionError):
        yield
