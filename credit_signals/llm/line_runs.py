"""An incremental store of per-line document counts, kept as LSM-style sorted runs in a shared directory.

Each batch of documents adds one run at level 0. When a level has ``fanout`` runs, they are compacted into one run at
the next level, so each hash is rewritten a logarithmic number of times and readers open only a few runs.

A run is a Parquet directory of ``(line_hash, n_docs)``, hash-partitioned into files and sorted within each file. It
is live from when its ``_SUCCESS`` marker is written until a higher-level run covers its batches. Runs are immutable,
so a job can be interrupted at any point and retried. Directories not listed by ``live`` can be deleted. Only one
writer at a time is supported.
"""

import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from credit_signals.sources.files import Location

_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)-(\d+)-until(\d+)-\w+")
_RUN_SCHEMA = "line_hash string, n_docs long"


class Run(NamedTuple):
    """Metadata for a sorted run holding the counts of batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    min_docs: int
    path: str

    def covers(self, other: "Run") -> bool:
        """Return whether ``other`` has been compacted into this run."""
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


class LineCountStore:
    """Line counts stored as runs under ``path``. A line is *common* if it occurs in at least ``min_docs`` documents."""

    def __init__(
        self, spark: SparkSession, path: str, min_docs: int = 10, fanout: int = 4
    ) -> None:
        if min_docs < 1 or fanout < 2:
            raise ValueError("min_docs must be at least 1 and fanout at least 2")
        self.spark = spark
        self.path = path
        self.min_docs = min_docs
        self.fanout = fanout
        if any(run.min_docs < min_docs for run in self.live()):
            raise ValueError(
                f"the runs in {path} stopped counting below {min_docs} documents"
            )

    def live(self) -> list[Run]:
        """Return the live runs, oldest first. Together they cover each batch exactly once."""
        root = Location(self.spark, self.path)
        committed_runs = [
            Run(*map(int, match.groups()), f"{self.path}/{match[0]}")
            for match in map(_RUN_NAME_PATTERN.fullmatch, root.names("level*"))
            if match and (root / f"{match[0]}/_SUCCESS").exists()
        ]
        live_runs = [
            run
            for run in committed_runs
            if not any(other.covers(run) for other in committed_runs)
        ]
        return sorted(live_runs, key=lambda run: run.first)

    def add(self, batch_id: int, line_hashes_df: DataFrame) -> None:
        """Add a batch, given one ``line_hash`` row per document and distinct line.

        Batch ids start at 0. A batch that was already added is skipped, and an out-of-order one raises ``ValueError``.
        Hashes that already reach ``min_docs`` in an existing run need no further counting and are left out of the
        new run.
        """
        runs = self.live()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(f"batch {next_batch_id} is due, not batch {batch_id}")
        if batch_id == next_batch_id:
            counts_df = line_hashes_df.groupBy("line_hash").agg(
                count("*").alias("n_docs")
            )
            common_df = (
                self._read(runs).filter(col("n_docs") >= self.min_docs).hint("merge")
            )
            # Referencing the count prevents join pushdown below the aggregation, which reduces a hot key to one row.
            join_condition = (counts_df["line_hash"] == common_df["line_hash"]) & (
                counts_df["n_docs"] > 0
            )
            self._write(
                counts_df.join(common_df, join_condition, "left_anti"),
                0,
                batch_id,
                batch_id,
            )
        self._compact()

    def common(self) -> DataFrame:
        """Return the distinct ``line_hash`` values of all common lines."""
        return (
            self._merge(self.live())
            .filter(col("n_docs") >= self.min_docs)
            .select("line_hash")
        )

    def _compact(self) -> None:
        while (
            len(latest_runs := self.live()[-self.fanout :]) == self.fanout
            and latest_runs[0].level == latest_runs[-1].level
        ):
            self._write(
                self._merge(latest_runs),
                latest_runs[0].level + 1,
                latest_runs[0].first,
                latest_runs[-1].last,
            )

    def _merge(self, runs: list[Run]) -> DataFrame:
        if len(runs) == 1:
            return self._read(runs)
        return (
            self._read(runs).groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))
        )

    def _read(self, runs: list[Run]) -> DataFrame:
        return self.spark.read.schema(_RUN_SCHEMA).parquet(*[run.path for run in runs])

    def _write(
        self, counts_df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        run_name = f"level{level}-batches{first_batch:08d}-{last_batch:08d}-until{self.min_docs}-{uuid4().hex}"
        writer = counts_df.sortWithinPartitions("line_hash").write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.path}/{run_name}")
