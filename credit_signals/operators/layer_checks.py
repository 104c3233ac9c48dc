"""Table-level data quality checks for dated layers: date readiness, data contracts and default rates."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from credit_signals.functions.numeric import is_valid_label
from credit_signals.operators.checks import Check, rate_to_exact_count, row_check
from credit_signals.periods import DateRange
from credit_signals.schemas import (
    ACCOUNT_ID,
    FEATURE_COLUMNS,
    GOLD_COLUMNS,
    LABEL,
    PROCESS_DATE,
    find_missing_columns,
)

DEFAULT_RATE_BOUNDS = (0.02, 0.15)


@dataclass(frozen=True)
class LayerContract:
    """Data contract for a layer: required columns, one row per account and non-negative monetary columns."""

    layer: str
    required: tuple[str, ...]
    money: tuple[str, ...]


GOLD_CONTRACT = LayerContract(
    "gold", GOLD_COLUMNS, ("spend_30d", "avg_amount_30d", "spend_volatility_30d")
)
FEATURE_CONTRACT = LayerContract(
    "features", FEATURE_COLUMNS, ("spend_30d", "spend_per_txn_30d")
)
TRAINING_CONTRACT = LayerContract(
    "training", (*FEATURE_COLUMNS, LABEL), FEATURE_CONTRACT.money
)


def check_required_columns(table: DataFrame, contract: LayerContract) -> Check:
    """Build a check that counts the required columns missing from the schema and fails if there are any."""
    missing_count = len(find_missing_columns(table, contract.required))
    return Check(
        "missing_columns",
        None,
        lit(missing_count / len(contract.required)),
        lit(missing_count),
        lit(not missing_count),
    )


def contract_checks(table: DataFrame, contract: LayerContract) -> list[Check]:
    """Build the checks for a contract, for use in enforcement or reporting."""
    missing_cols = find_missing_columns(table, contract.required)
    account_id = (
        lit(None).cast("long") if ACCOUNT_ID in missing_cols else col(ACCOUNT_ID)
    )
    has_negative_amount = reduce(
        or_,
        [col(name) < 0 for name in contract.money if name not in missing_cols],
        lit(False),
    )
    duplicate_count = F.count(account_id) - count_distinct(account_id)
    return [
        check_required_columns(table, contract),
        row_check("null_accounts", None, account_id.isNull()),
        Check(
            "surplus_rows",
            None,
            try_divide(duplicate_count, F.count("*")),
            duplicate_count,
            duplicate_count == 0,
        ),
        row_check("negative_money_rows", None, has_negative_amount),
    ]


def check_layer_contract(table: DataFrame, contract: LayerContract) -> DataFrame:
    """Count contract violations, grouped by process date if the table has that column."""
    violations = {
        check.name: check.violations for check in contract_checks(table, contract)
    }
    group_cols = [PROCESS_DATE] if PROCESS_DATE in table.columns else []
    counts = table.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        *[count.alias(name) for name, count in violations.items()]
    )
    return counts.select(
        lit(contract.layer).alias("layer"),
        "*",
        (greatest(*violations) == 0).alias("passed"),
    )


def check_date_ready(gold: DataFrame, dates: DateRange) -> DataFrame:
    """Report whether gold has rows for each date in ``dates``, and the latest ready date on or before it."""
    daily_counts = (
        gold.filter(col(PROCESS_DATE) <= dates.last).groupBy(PROCESS_DATE).count()
    )
    row_counts = map_from_entries(collect_list(struct(PROCESS_DATE, "count"))).alias(
        "row_counts"
    )
    calendar = daily_counts.agg(row_counts).withColumn(
        PROCESS_DATE, explode(dates.as_array())
    )
    process_date = col(PROCESS_DATE)
    gold_rows = zeroifnull(try_element_at("row_counts", process_date))
    return calendar.select(
        process_date,
        gold_rows.alias("gold_rows"),
        (gold_rows > 0).alias("ready"),
        array_max(
            F.filter(
                map_keys("row_counts"), lambda ready_date: ready_date <= process_date
            )
        ).alias("last_ready_date"),
    )


def default_rate_check(bounds: tuple[float, float] = DEFAULT_RATE_BOUNDS) -> Check:
    """Build a check that counts defaults and requires their rate among valid labels to be in ``bounds`` (inclusive)."""
    labelled_count = count_if(is_valid_label(LABEL))
    default_count = count_if(col(LABEL) == 1)
    within_bounds = default_count.between(
        *[rate_to_exact_count(rate, labelled_count) for rate in bounds]
    )
    return Check(
        "default_rate",
        None,
        try_divide(default_count, labelled_count),
        default_count,
        (labelled_count > 0) & within_bounds,
    )


def check_default_rate(
    labelled: DataFrame, bounds: tuple[float, float] = DEFAULT_RATE_BOUNDS
) -> DataFrame:
    """Report each cohort's default rate and whether it is within ``bounds`` (inclusive)."""
    labelled_count = count_if(is_valid_label(LABEL))
    default_count = count_if(col(LABEL) == 1)
    check = default_rate_check(bounds)
    return labelled.groupBy(PROCESS_DATE).agg(
        labelled_count.alias("labelled"),
        (F.count("*") - labelled_count).alias("unlabelled"),
        default_count.alias("defaults"),
        check.observed.alias("default_rate"),
        check.passed.alias("passed"),
    )
