"""Early-warning alerts for transactions that are large relative to the account's latest published baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from credit_signals.distributed.skew import skew_aware_join
from credit_signals.functions.money import to_money
from credit_signals.functions.numeric import is_finite
from credit_signals.functions.risk_rules import HIGH_VALUE_MULTIPLE
from credit_signals.schemas import ACCOUNT_ID, PROCESS_DATE


def account_baselines(gold: DataFrame) -> DataFrame:
    """Return each account's latest positive, finite mean amount by process date; the highest amount wins ties."""
    avg_amount = col("avg_amount_30d")
    latest = F.max(
        struct(
            col(PROCESS_DATE).alias("baseline_date"),
            avg_amount.alias("baseline_amount"),
        )
    )
    valid_df = gold.filter(
        col(ACCOUNT_ID).isNotNull() & (avg_amount > 0) & is_finite(avg_amount)
    )
    return (
        valid_df.groupBy(ACCOUNT_ID)
        .agg(latest.alias("latest"))
        .select(ACCOUNT_ID, "latest.*")
    )


def high_value_alerts(
    txns: DataFrame, baselines: DataFrame, multiple: int = HIGH_VALUE_MULTIPLE
) -> DataFrame:
    """Join bronze or silver transactions to account baselines and keep amounts of at least ``multiple`` times that."""
    joined_df = skew_aware_join(txns, baselines, ACCOUNT_ID)
    return joined_df.filter(
        to_money("amount").cast("double") >= multiple * col("baseline_amount")
    )
