"""Business rules for activity flags, behavioural stress, payment channels and risk grades."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, translate, trim, when

from credit_signals.functions.columns import ColumnOrName, as_column, flag
from credit_signals.functions.numeric import is_finite

LOW_ACTIVITY_TXNS = 2
INACTIVE_AFTER_DAYS = 30
HIGH_VALUE_MULTIPLE = 2

# Payment channels that upstream systems send in ``transaction_type``, and the fallback for any other value.
CHANNELS = ("UPI", "CARD", "NETBANKING", "ATM")
OTHER_CHANNEL = "OTHER"

# Inclusive upper PD bounds for risk grades 1, 2 and 3; anything higher is grade 4.
GRADE_THRESHOLDS = (0.02, 0.05, 0.15)


def low_activity_flag(count: ColumnOrName, max_txns: int = LOW_ACTIVITY_TXNS) -> Column:
    """Return 1 if there are at most ``max_txns`` transactions, else 0."""
    return flag(as_column(count) <= max_txns)


def inactivity_flag(
    recency: ColumnOrName, after_days: int = INACTIVE_AFTER_DAYS
) -> Column:
    """Return 1 if the last transaction was more than ``after_days`` days ago, else 0. Null recency returns 0."""
    return flag(as_column(recency) > after_days)


def is_high_value(
    amount: ColumnOrName,
    spend: ColumnOrName,
    count: ColumnOrName,
    multiple: int = HIGH_VALUE_MULTIPLE,
) -> Column:
    """Check whether ``amount`` is at least ``multiple`` times ``spend / count``, cross-multiplying to avoid division."""
    count = as_column(count)
    return (count > 0) & (as_column(amount) * count >= as_column(spend) * multiple)


@dataclass(frozen=True)
class StressRule:
    """Behavioural stress rule: a large ticket size on an inactive or low-activity account.

    Ticket size is the spend per transaction. A null or non-finite input fails only the condition that
    uses it, so the other condition can still match. Thresholds may be numbers or columns.
    """

    inactive_ticket: float | Column = 35_000
    sparse_ticket: float | Column = 40_000
    max_txns: int | Column = LOW_ACTIVITY_TXNS

    def inactive(
        self, ticket_size: ColumnOrName, inactive_flag: ColumnOrName
    ) -> Column:
        """Check whether the account is inactive and has a large ticket size."""
        return (as_column(inactive_flag) == 1) & _exceeds(
            ticket_size, self.inactive_ticket
        )

    def sparse(self, ticket_size: ColumnOrName, count: ColumnOrName) -> Column:
        """Check whether the account has few transactions and a large ticket size."""
        return (as_column(count) <= self.max_txns) & _exceeds(
            ticket_size, self.sparse_ticket
        )

    def flag(
        self,
        ticket_size: ColumnOrName,
        count: ColumnOrName,
        inactive_flag: ColumnOrName,
    ) -> Column:
        """Return 1 if either condition holds, else 0."""
        return flag(
            self.inactive(ticket_size, inactive_flag) | self.sparse(ticket_size, count)
        )


STANDARD_STRESS_RULE = StressRule()


def payment_channel(transaction_type: ColumnOrName) -> Column:
    """Map a transaction type to its payment channel, ignoring surrounding spaces and ASCII case."""
    raw = as_column(transaction_type)
    normalized = translate(trim(raw), string.ascii_lowercase, string.ascii_uppercase)
    return (
        when(raw.isin(*CHANNELS), raw)
        .when(normalized.isin(*CHANNELS), normalized)
        .otherwise(OTHER_CHANNEL)
    )


def risk_grade(
    score: ColumnOrName, thresholds: Sequence[float] = GRADE_THRESHOLDS
) -> Column:
    """Bucket a PD into a risk grade starting at 1. A score equal to a threshold gets the lower grade."""
    return sum((flag(as_column(score) > threshold) for threshold in thresholds), lit(1))


def _exceeds(value: ColumnOrName, threshold: float | Column) -> Column:
    return (as_column(value) > threshold) & is_finite(value)
