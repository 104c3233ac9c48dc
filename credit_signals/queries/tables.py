"""Readers for the tables in a data directory, and the default reporting dates for queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from credit_signals.operators.cleaning import (
    clean_transactions,
    clean_transactions_for_dates,
)
from credit_signals.operators.features import with_stress_flag
from credit_signals.operators.score_runs import filter_labelled_scores
from credit_signals.periods import DateRange
from credit_signals.sources.layers import read_layer
from credit_signals.sources.workspace import materialize

# The latest closed month in bronze, and the last dates in the gold snapshots and the topic archive.
REPORTING_MONTH = DateRange(date(2024, 3, 1), date(2024, 3, 31))
AS_OF = REPORTING_MONTH.last
LAST_SNAPSHOT_DATE = date(2023, 12, 31)
LAST_MESSAGE_DATE = date(2024, 4, 30)


class Tables:
    """Readers for a directory that stores each table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def messages(self) -> DataFrame:
        """Read the archive of the transaction topic, which starts at the earliest offset."""
        return self._read("txn_messages")

    def bronze(self) -> DataFrame:
        """Read the raw ingested events."""
        return self._read("bronze_transactions")

    def silver(self, dates: DateRange | None = None) -> DataFrame:
        """Derive cleaned silver transactions from bronze, optionally limited to the event dates in ``dates``."""
        return (
            clean_transactions(self.bronze())
            if dates is None
            else clean_transactions_for_dates(self.bronze(), dates)
        )

    def stored_silver(
        self, columns: Sequence[str], dates: DateRange | None = None
    ) -> DataFrame:
        """Materialize the given columns of ``silver`` for jobs that read them more than once."""
        return materialize(self.silver(dates).select(*columns))

    def gold(self) -> DataFrame:
        """Read the account profile snapshots by process date."""
        return self._read("gold_snapshots")

    def labelled(self) -> DataFrame:
        """Read the model development sample: features and observed outcomes."""
        return self._read("labelled_features")

    def flagged(self) -> DataFrame:
        """Return the development sample with the stress flag added."""
        return with_stress_flag(self.labelled())

    def notices(self) -> DataFrame:
        """Read the default notices from the collections system."""
        return self._read("default_events")

    def scores(self) -> DataFrame:
        """Read the probability of default (PD) scores from external models."""
        return self._read("pd_scores")

    def outcomes(self) -> DataFrame:
        """Return the valid scores that have an observed outcome."""
        return filter_labelled_scores(self.scores())

    def coefficients(self) -> DataFrame:
        """Read the coefficients of the stored logistic regression models."""
        return self._read("model_coefficients")

    def _read(self, name: str) -> DataFrame:
        return read_layer(self.spark, f"{self.data_dir}/{name}.parquet")
