"""CLI subcommands. Each function's parameters become its options and its docstring becomes its help text."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from credit_signals.distributed.ranks import top_n_per_group
from credit_signals.errors import CreditSignalsError, QualityGateError
from credit_signals.functions.risk_rules import StressRule
from credit_signals.operators.checks import (
    enforce_checks,
    feature_checks,
    findings,
    pd_checks,
)
from credit_signals.operators.features import account_features, with_stress_flag
from credit_signals.operators.labels import proxy_outcome
from credit_signals.periods import WINDOW_DAYS, DateRange
from credit_signals.plans.bronze import ingest_messages
from credit_signals.plans.daily_run import daily_results_to_df, run_daily_pipelines
from credit_signals.plans.features import (
    build_labels,
    build_training_set,
    filter_gold_by_date,
    publish_features,
)
from credit_signals.plans.gold import (
    backfill_gold,
    build_gold,
    merge_stress_history,
    publish_lineage,
    refresh_totals,
    require_gold_ready,
    start_totals,
    upsert_current_profiles,
)
from credit_signals.plans.lake import refresh_lake
from credit_signals.plans.modelling import (
    pd_from_transactions,
    pd_model_report,
    publish_scores,
    train_full_signal_challenger,
    train_nonlinear_challenger,
)
from credit_signals.plans.promotion import promote_layers
from credit_signals.plans.release import release_scores
from credit_signals.plans.silver import (
    build_silver,
    build_silver_with_quarantine,
    build_unfiltered_silver,
    merge_into_silver,
)
from credit_signals.plans.topic_run import run_topic_to_metrics, topic_results_to_df
from credit_signals.queries.catalogue import all_queries
from credit_signals.schemas import BRONZE_SCHEMA, STRESS_FLAG
from credit_signals.sources.layers import overwrite_layer, read_layer_stream
from credit_signals.sources.published import PublishedFolder
from credit_signals.sources.topic import read_topic, stream_topic
from credit_signals.sources.versioned import VersionedTable, read_current_table
from credit_signals.streaming import accounts, feed


def bronze(
    spark: SparkSession, source: str, target: str, run_time: datetime | None = None
) -> None:
    """Append all messages in a topic to bronze.

    The source is kafka://SERVERS/TOPIC or a Parquet archive of messages.
    """
    ingest_messages(read_topic(spark, source), target, run_time)


def silver(
    spark: SparkSession, source: str, target: str, quarantine: str | None = None
) -> None:
    """Rebuild clean silver from bronze, optionally quarantining rejected rows."""
    if quarantine is None:
        build_silver(read_current_table(spark, source), target)
    else:
        build_silver_with_quarantine(
            read_current_table(spark, source), target, quarantine
        )


def silver_unfiltered(spark: SparkSession, source: str, target: str) -> None:
    """Rebuild silver from all bronze rows, including invalid rows and duplicates."""
    build_unfiltered_silver(read_current_table(spark, source), target)


def silver_merge(
    spark: SparkSession, source: str, target: str, ingested_from: datetime
) -> None:
    """Merge bronze rows ingested at or after a given time into clean silver."""
    bronze_df = read_current_table(spark, source)
    merge_into_silver(
        bronze_df.filter(bronze_df["ingested_at"] >= ingested_from), target
    )


def gold(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date,
    window_days: int = WINDOW_DAYS,
) -> None:
    """Rebuild the account profiles for one date from clean or unfiltered silver."""
    build_gold(read_current_table(spark, source), target, as_of, window_days)


def gold_backfill(
    spark: SparkSession,
    source: str,
    target: str,
    first: date,
    last: date,
    window_days: int = WINDOW_DAYS,
) -> None:
    """Backfill gold snapshots for a range of process dates, overwriting only those dates."""
    backfill_gold(
        read_current_table(spark, source), target, DateRange(first, last), window_days
    )


def gold_ready(
    spark: SparkSession, source: str, first: date, last: date | None = None
) -> None:
    """Check that gold snapshots exist for a date or date range; fail and list any missing dates."""
    require_gold_ready(
        read_current_table(spark, source), DateRange(first, last or first)
    )


def gold_totals(spark: SparkSession, source: str, target: str, as_of: date) -> None:
    """Incrementally update the 30-day account totals to a date from clean silver, or build them on the first run."""
    totals_table = VersionedTable(spark, target)
    update_totals = refresh_totals if totals_table.exists() else start_totals
    update_totals(read_current_table(spark, source), totals_table, as_of)


def gold_current(
    spark: SparkSession, source: str, target: str, process_date: date | None = None
) -> None:
    """Upsert one or all gold snapshots into the table of latest account profiles."""
    upsert_current_profiles(
        _read_snapshots(spark, source, process_date), VersionedTable(spark, target)
    )


def gold_lineage(
    spark: SparkSession, source: str, topic: str, target: str, as_of: date
) -> None:
    """Write gold lineage for one date: source events, bronze loads and topic offsets."""
    publish_lineage(
        read_current_table(spark, source), read_topic(spark, topic), target, as_of
    )


def stress_history(
    spark: SparkSession, source: str, target: str, process_date: date | None = None
) -> None:
    """Merge one or all gold snapshots into the history of stress periods."""
    merge_stress_history(
        _read_snapshots(spark, source, process_date), VersionedTable(spark, target)
    )


def features(spark: SparkSession, source: str, target: str, process_date: date) -> None:
    """Publish features for one date from gold; fail and list the failed checks if the quality gate fails."""
    publish_features(
        read_current_table(spark, source), PublishedFolder(spark, target), process_date
    )


def training_set(
    spark: SparkSession,
    source: str,
    target: str,
    inactive_ticket: float = StressRule.inactive_ticket,
    sparse_ticket: float = StressRule.sparse_ticket,
    max_txns: int = StressRule.max_txns,
) -> None:
    """Rebuild the training set: the features with their behavioural stress flag."""
    build_training_set(
        read_current_table(spark, source),
        target,
        StressRule(inactive_ticket, sparse_ticket, max_txns),
    )


def labels(
    spark: SparkSession,
    source: str,
    notices: str,
    target: str,
    reported_before: datetime,
) -> None:
    """Rebuild the 6- and 12-month default labels for the gold snapshots."""
    build_labels(
        read_current_table(spark, source),
        read_current_table(spark, notices),
        target,
        reported_before,
    )


def train(
    spark: SparkSession, source: str, target: str, proxy_labels: bool = False
) -> None:
    """Train, explain and evaluate the baseline PD model; fail if there is only one class.

    The source must contain observed_default_flag, unless proxy labels are generated with --proxy-labels.
    """
    flagged_df = _ensure_stress_flag(spark, source)
    pd_model_report(
        proxy_outcome(flagged_df) if proxy_labels else flagged_df, target
    ).show(truncate=False)


def train_from_silver(
    spark: SparkSession, source: str, notices: str, target: str, as_of: date
) -> None:
    """Train a PD model on clean silver and observed defaults, and score every active account with it."""
    pd_from_transactions(
        read_current_table(spark, source),
        read_current_table(spark, notices),
        as_of,
        target,
    )


def train_full_signal(
    spark: SparkSession, source: str, notices: str, target: str, process_date: date
) -> None:
    """Train and evaluate a challenger model on all eight signals of one gold snapshot."""
    train_full_signal_challenger(
        read_current_table(spark, source),
        read_current_table(spark, notices),
        process_date,
        target,
    )


def train_forest(spark: SparkSession, source: str, target: str) -> None:
    """Train a random forest as a challenger to the baseline model, and score the same holdout set with it."""
    train_nonlinear_challenger(_ensure_stress_flag(spark, source), target)


def score(spark: SparkSession, source: str, coefficients: str, target: str) -> None:
    """Score a feature table with every stored model."""
    publish_scores(
        _ensure_stress_flag(spark, source),
        read_current_table(spark, coefficients),
        target,
    )


def validate_scores(
    spark: SparkSession, source: str, pd_column: str = "y_score"
) -> None:
    """Check that a table's PD column exists and contains only probabilities; fail and list any failed checks."""
    scores_df = read_current_table(spark, source)
    enforce_checks(scores_df, pd_checks(scores_df, pd_column))


def release(
    spark: SparkSession,
    source: str,
    coefficients: str,
    labelled: str,
    target: str,
    process_date: date,
    model: str,
) -> None:
    """Release a stored model's scores for one gold snapshot; fail and list any failed data or model checks."""
    snapshot_df = filter_gold_by_date(read_current_table(spark, source), process_date)
    models_df = read_current_table(spark, coefficients)
    enforce_checks(account_features(snapshot_df), feature_checks())
    selected_model_df = models_df.filter(models_df["model_version"] == model)
    if not (
        result := release_scores(
            snapshot_df, selected_model_df, _ensure_stress_flag(spark, labelled), target
        ).first()
    ):
        raise CreditSignalsError(f"{coefficients} holds no model {model!r}")
    if failed_checks := findings(result["outcomes"]):
        raise QualityGateError(failed_checks)


def promote(
    spark: SparkSession,
    source: str,
    notices: str,
    lake: str,
    process_date: date,
    reported_before: datetime,
) -> None:
    """Publish gold, features and the labelled training set for one date; fail on the first layer contract violation."""
    snapshot_df = filter_gold_by_date(read_current_table(spark, source), process_date)
    require_gold_ready(snapshot_df, DateRange(process_date, process_date))
    last_result = promote_layers(
        snapshot_df, read_current_table(spark, notices), lake, reported_before
    )[-1]
    if last_result.findings:
        raise CreditSignalsError(
            f"the {last_result.layer} layer {QualityGateError(last_result.findings)}"
        )


def topic_run(spark: SparkSession, source: str, lake: str, process_date: date) -> None:
    """Run or resume one date's pipeline from the topic to model evaluation; fail unless the model is usable."""
    result = run_topic_to_metrics(read_topic(spark, source), lake, process_date)
    topic_results_to_df(spark, [result]).show(truncate=False)
    if result.failure:
        raise result.failure


def daily_run(
    spark: SparkSession,
    source: str,
    notices: str,
    target: str,
    process_date: date,
    through: date | None = None,
) -> None:
    """Run or resume the daily pipeline from gold snapshots to model evaluation; fail if any date does not complete."""
    dates = DateRange(process_date, through or process_date)
    results = run_daily_pipelines(
        read_current_table(spark, source),
        read_current_table(spark, notices),
        target,
        dates,
    )
    daily_results_to_df(spark, results).show(len(dates), truncate=False)
    if failures := [
        f"{result.process_date}: {result.failure}"
        for result in results
        if result.failure
    ]:
        raise CreditSignalsError("; ".join(failures))


def lake_refresh(
    spark: SparkSession,
    source: str,
    lake: str,
    as_of: date,
    window_days: int = WINDOW_DAYS,
) -> None:
    """Run or resume a refresh of every layer, from the topic to the training set."""
    refresh_lake(read_topic(spark, source), lake, as_of, window_days)


def stream_bronze(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Ingest new topic messages into bronze with exactly-once semantics."""
    feed.ingest_incremental(
        stream_topic(spark, source), target, checkpoint, interval
    ).awaitTermination()


def stream_silver(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Merge new topic messages directly into clean silver."""
    messages_df = stream_topic(spark, source)
    feed.stream_clean_transactions(
        messages_df, target, quarantine, checkpoint, interval
    ).awaitTermination()


def stream_health(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain hourly counts of the topic's invalid and late messages."""
    feed.stream_feed_health(
        stream_topic(spark, source), target, checkpoint, interval
    ).awaitTermination()


def stream_profiles(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    as_of: date,
    interval: str | None = None,
) -> None:
    """Update the account profiles for one date as new bronze rows arrive."""
    bronze_df = read_layer_stream(spark, source, BRONZE_SCHEMA)
    accounts.stream_account_profiles(
        bronze_df, target, checkpoint, as_of, interval=interval
    ).awaitTermination()


def stream_spend(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Aggregate spend per account over sliding 30-day windows as new bronze rows arrive."""
    bronze_df = read_layer_stream(spark, source, BRONZE_SCHEMA)
    accounts.stream_sliding_spend(
        bronze_df, target, checkpoint, interval=interval
    ).awaitTermination()


def stream_alerts(
    spark: SparkSession,
    source: str,
    baselines: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Emit alerts for new bronze rows with an amount of at least twice the account's mean in the gold snapshots."""
    bronze_df = read_layer_stream(spark, source, BRONZE_SCHEMA)
    baselines_df = read_current_table(spark, baselines)
    accounts.stream_high_value_alerts(
        bronze_df, baselines_df, target, checkpoint, interval
    ).awaitTermination()


def query(
    spark: SparkSession, name: str, data_dir: str, target: str | None = None
) -> None:
    """Run a predefined query on a directory of tables, and show its first rows or write it to a directory."""
    queries_by_name = all_queries()
    if name not in queries_by_name:
        raise CreditSignalsError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries_by_name))}"
        )
    result_df = queries_by_name[name](spark, data_dir)
    if target is None:
        result_df.show(truncate=False)
    else:
        overwrite_layer(result_df, target)


def preview(
    spark: SparkSession, source: str, rows: int = 20, order_by: str | None = None
) -> None:
    """Show a table's schema and first rows."""
    df = read_current_table(spark, source)
    df.printSchema()
    (df if order_by is None else top_n_per_group(df, [order_by], rows)).show(
        rows, truncate=False
    )


def _read_snapshots(
    spark: SparkSession, source: str, process_date: date | None
) -> DataFrame:
    snapshots_df = read_current_table(spark, source)
    return (
        snapshots_df
        if process_date is None
        else filter_gold_by_date(snapshots_df, process_date)
    )


def _ensure_stress_flag(spark: SparkSession, source: str) -> DataFrame:
    df = read_current_table(spark, source)
    return df if STRESS_FLAG in df.columns else with_stress_flag(df)


COMMANDS = (
    bronze,
    silver,
    silver_unfiltered,
    silver_merge,
    gold,
    gold_backfill,
    gold_ready,
    gold_totals,
    gold_current,
    gold_lineage,
    stress_history,
    features,
    training_set,
    labels,
    train,
    train_from_silver,
    train_full_signal,
    train_forest,
    score,
    validate_scores,
    release,
    promote,
    topic_run,
    daily_run,
    lake_refresh,
    stream_bronze,
    stream_silver,
    stream_health,
    stream_profiles,
    stream_spend,
    stream_alerts,
    query,
    preview,
)
