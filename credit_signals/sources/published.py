"""Publish plain Parquet directories that any reader can open, without exposing partial writes.

New data is staged next to the live directory and swapped in with two renames. Replaced versions are kept in the hidden
sibling directory ``.<name>.history`` until an operator expires them. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from credit_signals.sources.files import Location, TempFolder
from credit_signals.sources.layers import append_layer, read_layer

_LABEL_PREFIX = "_label_"
_REPLACED, _RETIRED = "replaced", "retired"


class PublishedFolder:
    """A directory whose contents are replaced atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._live = Location(spark, path)
        self._history = self._live.parent() / f".{self._live.name()}.history"

    def exists(self) -> bool:
        """Return whether a published version exists."""
        return bool(self._current().names())

    def label(self) -> str:
        """Return the label of the live version."""
        return "".join(self._current().names(f"{_LABEL_PREFIX}*")).removeprefix(
            _LABEL_PREFIX
        )

    def read(self) -> DataFrame:
        """Read the live version, even if a writer was interrupted between the two renames."""
        return read_layer(self.spark, self._current().path)

    def publish(
        self,
        df: DataFrame,
        label: str = "",
        gate: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Publish ``df`` with a ``label``, such as its date, and return the data read back from storage.

        ``gate`` is an optional callback that validates the staged data before it goes live, and raises to abort.
        """
        with self.staging() as staging_dir:
            df.write.parquet(staging_dir.path)
            if gate:
                gate(read_layer(self.spark, staging_dir.path, df.schema))
            (staging_dir / f"{_LABEL_PREFIX}{label}").touch()
        return read_layer(self.spark, self._live.path, df.schema)

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a staging path for writing and validating the next version, and publish it unless the block raises."""
        self._recover()
        with TempFolder(self.spark, self._history.path, "staged") as temp_dir:
            staging_dir = temp_dir / "rows"
            yield staging_dir
            self.swap_in(staging_dir)

    def swap_in(self, staging_dir: Location) -> None:
        """Promote a fully written directory on the same file system to the live version."""
        self._recover()
        try:
            self._set_aside(_REPLACED)
            staging_dir.move_to(self._live)
        finally:
            self._recover()

    def retire(self) -> None:
        """Archive the live version without replacing it, ahead of a rerun that rebuilds it incrementally."""
        self._recover()
        self._set_aside(_RETIRED)

    def _set_aside(self, reason: str) -> None:
        if self._live.exists():
            last_version = max(
                (int(name.partition("-")[0]) for name in self._history.names("[0-9]*")),
                default=0,
            )
            self._live.move_to(self._history / f"{last_version + 1:08d}-{reason}")

    def _current(self) -> Location:
        versions = [] if self._live.exists() else self._history.names("[0-9]*")
        return (
            self._history / versions[-1]
            if versions and versions[-1].endswith(_REPLACED)
            else self._live
        )

    def _recover(self) -> None:
        if (current := self._current()) is not self._live:
            current.move_to(self._live)


def publish_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite the partitions present in ``df``, each one atomically, and return the full stored table."""
    spark = df.sparkSession
    with TempFolder(spark, path, ".staged") as staging_dir:
        append_layer(df, staging_dir.path, *partition_by)
        for partition in list(_list_partitions(staging_dir, partition_by)):
            PublishedFolder(spark, f"{path}/{partition}").swap_in(
                staging_dir / partition
            )
    return read_layer(spark, path, df.schema)


def _list_partitions(base_dir: Location, columns: Sequence[str]) -> Iterator[str]:
    first, *rest = columns
    for name in base_dir.names(f"{first}=*"):
        yield from (
            [f"{name}/{subpath}" for subpath in _list_partitions(base_dir / name, rest)]
            if rest
            else [name]
        )
