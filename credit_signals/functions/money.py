"""Monetary expressions. Amounts are summed and compared as exact decimals and cast to double only for output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, signum, when

from credit_signals.functions.columns import ColumnOrName, as_column
from credit_signals.functions.numeric import finite_or_null
from credit_signals.schemas import MONEY_TYPE


def cast_amount(amount: ColumnOrName) -> Column:
    """Cast the amount to double, returning null if it is not numeric."""
    return as_column(amount).try_cast("double")


def to_money(amount: ColumnOrName) -> Column:
    """Round the amount half-up to cents, returning null for NaN, infinities and magnitudes of 10^16 or more."""
    return as_column(amount).try_cast(MONEY_TYPE)


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate: sum decimal amounts exactly and cast to double, returning 0 if there are none."""
    return coalesce(F.sum(amount).cast("double"), lit(0.0))


def spend_per_txn(spend: ColumnOrName, count: ColumnOrName) -> Column:
    """Return spend divided by count, rounded half-up to cents, or 0 if the count is not positive.

    Uses integer division on cents, so 2.01 / 2 gives 1.01 where floating-point division would give 1.00.
    Non-finite spend returns null. Spend that overflows the money type falls back to floating-point division.
    """
    spend, count = as_column(spend), as_column(count)
    cents = F.abs((to_money(spend) * 100).cast("long"))
    exact_avg = (
        signum(spend)
        * _integer_divide(cents + _integer_divide(count, lit(2)), count)
        / 100
    )
    return when(
        count > 0, coalesce(exact_avg, F.round(finite_or_null(spend) / count, 2))
    ).otherwise(0.0)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
