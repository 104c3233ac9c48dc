"""Aggregates over an account's silver transactions, shared by the batch and streaming profiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, datediff, sqrt

from credit_signals.functions.money import money_sum
from credit_signals.functions.numeric import stable_variance


def account_spend() -> Column:
    """Return the total transaction amount."""
    return money_sum("amount")


def account_txn_count() -> Column:
    """Return the number of transactions."""
    return count("*")


def account_avg_amount() -> Column:
    """Return the unrounded mean amount. Spark's decimal average would keep only six decimal places."""
    return account_spend() / account_txn_count()


def spend_volatility() -> Column:
    """Return the sample standard deviation of the amounts, or null for a single transaction."""
    return sqrt(stable_variance(col("amount").cast("double")))


def merchant_diversity() -> Column:
    """Return the exact count of distinct non-null merchants."""
    return count_distinct("merchant_id")


def account_recency(as_of: Column) -> Column:
    """Return the number of calendar days from the latest transaction to ``as_of``."""
    return datediff(as_of, F.max("event_date"))


def high_value_ratio() -> Column:
    """Return the fraction of transactions with ``is_high_value_txn`` set."""
    return avg("is_high_value_txn")
