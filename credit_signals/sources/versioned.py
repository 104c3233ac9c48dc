"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Overwriting a folder deletes the old files before the new ones exist. Instead, every write here goes to a new
numbered subfolder, which is committed once Spark writes its ``_SUCCESS`` marker. A job that fails
mid-write leaves the previous version current, and a job may read the table it is about to overwrite.
Concurrent writers are not supported. Obsolete versions must be expired by the operator, except that with
``RETAINED_VERSIONS`` set, a long-running job deletes the older versions that it wrote itself.
"""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from credit_signals.errors import NotReadyError
from credit_signals.settings import RETAINED_VERSIONS
from credit_signals.sources.files import Location, ManagedFolder
from credit_signals.sources.layers import read_layer
from credit_signals.sources.published import PublishedFolder

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d{8})_?(.*)")
_UPSERT_PREFIX = "upsert-by-"
_PARTIAL_OVERWRITE_PREFIX = "parts-"
_PART_COLUMN = "part"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Version(NamedTuple):
    """A single version of a table, stored in its own subfolder."""

    number: int
    label: str
    path: str

    @property
    def upsert_key(self) -> list[str]:
        """The key columns if this version is an upsert delta, otherwise an empty list."""
        return (
            self.label.removeprefix(_UPSERT_PREFIX).split("-")
            if self.label.startswith(_UPSERT_PREFIX)
            else []
        )

    @property
    def is_whole(self) -> bool:
        """Whether this version is a full snapshot of the table."""
        return not self.label.startswith((_UPSERT_PREFIX, _PARTIAL_OVERWRITE_PREFIX))


class VersionedTable:
    """A table with atomic writes: full snapshots, with either upserts or partition overwrites in between."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None
        self._written: list[ManagedFolder] = []

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions_in_use())

    def label(self) -> str:
        """Return the label of the current version."""
        return self._require_versions()[0].label.removeprefix(_PARTIAL_OVERWRITE_PREFIX)

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the returned DataFrame."""
        versions = self._require_versions()
        if partition_paths := self._newest_parts(versions):
            return self.spark.read.parquet(*partition_paths)
        latest_df = read_layer(self.spark, versions[0].path, self._schema)
        if len(versions) == 1:
            return latest_df
        version_dfs = [
            read_layer(self.spark, version.path, latest_df.schema).withColumn(
                "_version", lit(version.number)
            )
            for version in versions
        ]
        max_version = F.max("_version").over(
            Window.partitionBy(*versions[0].upsert_key)
        )
        merged_df = reduce(DataFrame.union, version_dfs).withColumn(
            "_is_latest", col("_version") == max_version
        )
        return merged_df.filter("_is_latest").select(*latest_df.columns)

    def publish(
        self, df: DataFrame, label: str = "", part_by: str | None = None
    ) -> None:
        """Commit ``df`` as the current version, together with ``label`` (for example, a process date).

        If ``part_by`` is given, write one partition per value of that column, including null.
        """
        next_version = (
            max((version.number for version in self._versions()), default=0) + 1
        )
        folder = ManagedFolder(
            self.spark,
            f"{self.path}/v{next_version:08d}" + (f"_{label}" if label else ""),
        )
        self._written.append(folder)
        writer = df.write
        if part_by is not None:
            # An empty DataFrame produces no partitions, so write an empty file to preserve the schema.
            df.limit(0).write.mode("append").option(
                _SUCCESS_MARKER_KEY, "false"
            ).parquet(folder.path)
            writer = (
                df.withColumn(_PART_COLUMN, col(part_by))
                .hint("rebalance", _PART_COLUMN)
                .write.partitionBy(_PART_COLUMN)
            )
        writer.mode("append").option(_SUCCESS_MARKER_KEY, "true").parquet(folder.path)
        self._schema = df.schema
        self._expire_own_versions()

    def replace_parts(self, df: DataFrame, label: str, part_by: str) -> None:
        """Overwrite or add the partitions present in ``df``. Other partitions are neither read nor written."""
        self.publish(df, _PARTIAL_OVERWRITE_PREFIX + label, part_by)

    def upsert(
        self, updates_df: DataFrame, key_columns: Sequence[str], compact_after: int = 24
    ) -> None:
        """Idempotently upsert ``updates_df``, which must be unique on ``key_columns``.

        Only the changed rows are written, and reads select the latest row per key (merge-on-read). After
        ``compact_after`` upserts the table is compacted into a full snapshot, which bounds the read cost.
        """
        self.publish(updates_df, _UPSERT_PREFIX + "-".join(key_columns))
        if len(self.versions_in_use()) > compact_after:
            self.publish(self.read())

    def versions_in_use(self) -> list[Version]:
        """Return the latest committed snapshot and the deltas committed after it, newest first."""
        active_versions = []
        for version in reversed(self._versions()):
            if Location(self.spark, f"{version.path}/_SUCCESS").exists():
                active_versions.append(version)
                if version.is_whole:
                    break
        return active_versions

    def _newest_parts(self, versions: list[Version]) -> list[str]:
        latest_paths = {}
        for version in versions:
            for partition in Location(self.spark, version.path).names(
                f"{_PART_COLUMN}=*"
            ):
                latest_paths.setdefault(partition, f"{version.path}/{partition}")
        return list(latest_paths.values())

    def _expire_own_versions(self) -> None:
        if (n_retained := RETAINED_VERSIONS.of(self.spark)) >= 0:
            active_paths = {version.path for version in self.versions_in_use()}
            for folder in [
                folder
                for folder in reversed(self._written)
                if folder.path not in active_paths
            ][n_retained:]:
                folder.remove()
                self._written.remove(folder)

    def _require_versions(self) -> list[Version]:
        if not (versions := self.versions_in_use()):
            raise NotReadyError(f"nothing has been published to {self.path}")
        return versions

    def _versions(self) -> list[Version]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            Location(self.spark, self.path).names("v*"),
        )
        return [
            Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current state of any table the library writes, whether versioned or a plain Parquet folder."""
    table = VersionedTable(spark, path)
    try:
        return table.read() if table.exists() else PublishedFolder(spark, path).read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise NotReadyError(f"there is no table at {path}") from error
        raise
