"""Transition matrices of account movements between numbered states across consecutive observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from credit_signals.schemas import ACCOUNT_ID

ABSENT_STATE = 0


def assign_date_pairs(
    observations: DataFrame, date_col: str, prev_date_col: str, next_date_col: str
) -> DataFrame:
    """Explode each row into the date pair it starts and the date pair it ends, where those exist.

    Adds ``from_date``, ``to_date`` and ``opens``, so consecutive observations can be compared without a self-join.
    """

    def build_pair(from_col: str, to_col: str, is_start: bool) -> Column:
        return struct(
            col(from_col).alias("from_date"),
            col(to_col).alias("to_date"),
            lit(is_start).alias("opens"),
        )

    date_pairs = inline(
        array(
            build_pair(date_col, next_date_col, True),
            build_pair(prev_date_col, date_col, False),
        )
    )
    return observations.select("*", date_pairs).dropna(subset=["from_date", "to_date"])


def compute_transition_matrix(
    paired: DataFrame, group_cols: Sequence[str], state_col: str
) -> DataFrame:
    """Count accounts by date pair, ``from_state`` and ``to_state``.

    ``paired`` is the output of ``assign_date_pairs``. An account's state on a date is the maximum over its rows,
    or ``ABSENT_STATE`` if it has none. ``from_share`` sums to 1 per group, date pair and ``from_state``.
    """
    pair_keys = [*group_cols, "from_date", "to_date"]
    transitions = paired.groupBy(*pair_keys, ACCOUNT_ID).agg(
        F.max(when(col("opens"), col(state_col)).otherwise(ABSENT_STATE)).alias(
            "from_state"
        ),
        F.max(when(~col("opens"), col(state_col)).otherwise(ABSENT_STATE)).alias(
            "to_state"
        ),
    )
    counts = transitions.groupBy(*pair_keys, "from_state", "to_state").agg(
        count("*").alias("accounts")
    )
    from_state_window = Window.partitionBy(*pair_keys, "from_state")
    return counts.withColumn(
        "from_share", col("accounts") / F.sum("accounts").over(from_state_window)
    )
