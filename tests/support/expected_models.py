"""Pandas reference implementations of the model-fitting queries. Each takes the data directory."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd

from tests.support.brute_force import (
    ReferenceLogisticRegression,
    auc_and_ks,
    class_positions,
    is_in_test_split,
    isotonic_steps,
)
from tests.support.compare import run_sql_to_pandas

FEATURE_COLUMNS = [
    "spend_per_txn_30d",
    "txn_count_30d",
    "recency_days_is_inactive_30d",
    "behavioral_stress_flag",
]
MODEL_TERMS = ["intercept", *FEATURE_COLUMNS]
RUN_KEY_COLUMNS = ["score_date", "model_version"]


def sample(data_dir: str) -> pd.DataFrame:
    """Return the usable, labelled rows of the development sample."""
    sql = "SELECT *, observed_default_flag AS label FROM ${flagged_sample} WHERE usable AND label IN (0, 1)"
    return run_sql_to_pandas(data_dir, sql)


def pd_model_report(data_dir: str) -> list[tuple]:
    return _build_expected_report(sample(data_dir))


def proxy_model_report(data_dir: str) -> list[tuple]:
    sql = """
        SELECT accounts.*, proxy_default_flag AS label
        FROM ${flagged_sample} AS accounts JOIN ${proxy_outcome} USING (account_id) WHERE usable"""
    return _build_expected_report(run_sql_to_pandas(data_dir, sql))


def coefficient_table(data_dir: str) -> list[tuple]:
    model = _fit_model(sample(data_dir))
    odds_ratios = [
        math.exp(value) if model.fitted else None for value in model.coefficients
    ]
    return list(
        zip(MODEL_TERMS, model.coefficients, model.std_errors, odds_ratios, strict=True)
    )


def coefficient_stability(data_dir: str) -> list[tuple]:
    rows, expected = sample(data_dir), []
    for cohort in set(rows["process_date"]):
        train_rows = rows[rows["process_date"] != cohort]
        coefficients = zip(
            MODEL_TERMS, _fit_model(train_rows).coefficients, strict=True
        )
        expected += [
            (cohort, term, len(train_rows), value) for term, value in coefficients
        ]
    return expected


def cross_validated_pd(data_dir: str) -> list[tuple]:
    rows, expected = sample(data_dir), []
    for fold, fold_rows in rows.groupby(class_positions(rows) % 5):
        model = _fit_model(rows.drop(fold_rows.index))
        scores = model.predict(fold_rows[FEATURE_COLUMNS])
        mean_and_brier = (
            (np.mean(scores), np.mean((scores - fold_rows["label"]) ** 2))
            if model.fitted
            else (None, None)
        )
        expected.append(
            (
                fold,
                len(fold_rows),
                fold_rows["label"].sum(),
                *mean_and_brier,
                auc_and_ks(scores, fold_rows["label"])[0],
            )
        )
    return expected


def out_of_time_validation(data_dir: str) -> list[tuple]:
    rows, expected = sample(data_dir), []
    is_train = rows["process_date"] <= date(2021, 8, 31)
    model = _fit_model(rows[is_train])
    for cohort, cohort_rows in rows[~is_train].groupby("process_date"):
        scores = model.predict(cohort_rows[FEATURE_COLUMNS])
        mean_pd = np.mean(scores) if model.fitted else None
        expected.append(
            (
                cohort,
                len(cohort_rows),
                cohort_rows["label"].sum(),
                mean_pd,
                *auc_and_ks(scores, cohort_rows["label"]),
            )
        )
    return expected


def daily_pd_run(data_dir: str) -> list[tuple]:
    results = [
        (day, *_compute_expected_daily_result(data_dir, day))
        for day in (date(2023, 12, day) for day in range(25, 29))
    ]
    return [result + (None,) * (8 - len(result)) for result in results]


def topic_to_metrics_run(data_dir: str) -> list[tuple]:
    return [
        _compute_expected_topic_result(data_dir, date(2024, 4, day))
        for day in (28, 29, 30)
    ]


def pd_from_transactions(data_dir: str) -> list[tuple]:
    rows = run_sql_to_pandas(
        data_dir,
        f"""
        SELECT account_id, ((sum(amount) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS spend_per_txn_30d,
            count(*) AS txn_count_30d, 0 AS recency_days_is_inactive_30d,
            (count(*) <= 2 AND spend_per_txn_30d > 40000)::INT AS behavioral_stress_flag,
            {_build_default_flag_sql("BETWEEN '2024-04-01' AND '2025-03-31'")} AS label
        FROM ${{march_silver}} AS own WHERE {_build_default_flag_sql("<= '2024-03-31'")} = 0 GROUP BY account_id""",
    )
    scores = [
        score if score is None else max(score, 1e-6)
        for score in _fit_model(rows).predict(rows[FEATURE_COLUMNS])
    ]
    return list(
        zip(
            rows["account_id"],
            rows["behavioral_stress_flag"],
            rows["label"],
            scores,
            strict=True,
        )
    )


def full_signal_challenger(data_dir: str) -> list[tuple]:
    rows = run_sql_to_pandas(
        data_dir,
        f"""
        SELECT * EXCLUDE (process_date), {_build_default_flag_sql("BETWEEN '2024-01-01' AND '2024-12-30'")} AS label
        FROM gold_snapshots AS own
        WHERE process_date = '2023-12-31' AND account_id IS NOT NULL AND {_build_default_flag_sql("<= '2023-12-31'")} = 0
        QUALIFY count(*) OVER (PARTITION BY account_id) = 1""",
    )
    signals = rows.drop(columns=["account_id", "label"]).astype(float)
    features = np.log1p(signals.where(np.isfinite(signals) & (signals > 0), 0))
    is_test = is_in_test_split(rows)
    scores = ReferenceLogisticRegression(
        features[~is_test], rows["label"][~is_test]
    ).predict(features)
    return list(
        zip(
            rows["account_id"],
            np.where(is_test, "test", "train"),
            rows["label"],
            scores,
            strict=True,
        )
    )


def recalibrate_scores(data_dir: str) -> list[tuple]:
    expected = []
    for run_key, rows in run_sql_to_pandas(data_dir, "FROM ${labelled_scores}").groupby(
        RUN_KEY_COLUMNS
    ):
        clipped = rows[["y_score"]].clip(1e-6, 0.999999)
        has_variance = clipped["y_score"].nunique() > 1
        coefficients = (
            ReferenceLogisticRegression(
                np.log(clipped / (1 - clipped)), rows["y_true"]
            ).coefficients
            if has_variance
            else (None, None)
        )
        expected.append((*run_key, len(rows), *coefficients))
    return expected


def monotone_pd_calibration(data_dir: str) -> list[tuple]:
    runs = run_sql_to_pandas(data_dir, "FROM ${labelled_scores}").groupby(
        RUN_KEY_COLUMNS
    )
    return [
        (*run_key, *step)
        for run_key, rows in runs
        for step in isotonic_steps(rows["y_score"], rows["y_true"])
    ]


def _fit_model(rows: pd.DataFrame) -> ReferenceLogisticRegression:
    return ReferenceLogisticRegression(rows[FEATURE_COLUMNS], rows["label"])


def _compute_holdout_metrics(rows: pd.DataFrame) -> tuple:
    is_test = is_in_test_split(rows)
    return auc_and_ks(
        _fit_model(rows[~is_test]).predict(rows[is_test][FEATURE_COLUMNS]),
        rows[is_test]["label"],
    )


def _build_expected_report(rows: pd.DataFrame) -> list[tuple]:
    expected = [
        ("train", *metric)
        for metric in zip(("auc", "ks"), _compute_holdout_metrics(rows), strict=True)
    ]
    for fit_name, fit_rows in {
        "all": rows,
        "train": rows[~is_in_test_split(rows)],
    }.items():
        expected.append((fit_name, "rows", float(len(fit_rows))))
        expected += [
            (fit_name, *term)
            for term in zip(MODEL_TERMS, _fit_model(fit_rows).coefficients, strict=True)
        ]
    return expected


def _build_default_flag_sql(date_condition: str) -> str:
    return f"(EXISTS (FROM default_events WHERE account_id = own.account_id AND default_date {date_condition}))::INT"


def _compute_expected_daily_result(data_dir: str, day: date) -> tuple:
    gold = run_sql_to_pandas(
        data_dir, f"FROM ${{gold_features}} WHERE process_date = '{day}'"
    )
    if gold.empty:
        return "not_ready", 0
    if not run_sql_to_pandas(
        data_dir, f"FROM ${{feature_quality_report}} WHERE process_date = '{day}'"
    )["passed"].all():
        return "gate_failed", len(gold)
    rows = run_sql_to_pandas(
        data_dir,
        f"""
        SELECT *, {_build_default_flag_sql("- process_date BETWEEN 1 AND 365")} AS label FROM ${{gold_features}} AS own
        WHERE process_date = '{day}' AND account_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY account_id) = 1""",
    ).dropna(subset=FEATURE_COLUMNS)
    counts = (
        len(gold),
        gold["behavioral_stress_flag"].sum(),
        len(rows),
        rows["label"].sum(),
    )
    if rows.groupby([is_in_test_split(rows), "label"]).ngroups < 4:
        return "one_class", *counts
    return "done", *counts, *_compute_holdout_metrics(rows)


def _compute_expected_topic_result(data_dir: str, day: date) -> tuple:
    columns = (
        'transaction_id, account_id, amount, merchant_id, transaction_type, "timestamp"'
    )
    layer_ctes = f"""
        WITH landed AS (
            SELECT {columns} FROM bronze_transactions UNION ALL
            SELECT {columns} FROM ${{decoded_messages}} WHERE make_timestamp(epoch_us(broker_time))::DATE <= '{day}'
        ), events AS (SELECT DISTINCT * FROM landed), silver AS (FROM ${{typed_events}} WHERE fault IS NULL)"""
    layer_counts = run_sql_to_pandas(
        data_dir,
        f"{layer_ctes} SELECT (SELECT count(*) FROM landed), count(*) FROM silver",
    ).iloc[0]
    rows = run_sql_to_pandas(
        data_dir,
        f"""{layer_ctes}
        SELECT account_id, sum(money) AS spend, count(*) AS txn_count_30d, 0 AS recency_days_is_inactive_30d,
            ((spend * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS spend_per_txn_30d,
            (count(*) <= 2 AND spend_per_txn_30d > 40000)::INT AS behavioral_stress_flag,
            (('0x' || md5('default:42:' || account_id)[:8])::BIGINT / 2 ** 32
             < if(behavioral_stress_flag = 1, 0.15, 0.02))::INT AS label
        FROM silver WHERE event_date BETWEEN DATE '{day}' - 30 AND '{day}' GROUP BY account_id""",
    )
    counts = (
        *layer_counts,
        len(rows),
        sum(rows["spend"], Decimal("0.00")),
        *rows[[FEATURE_COLUMNS[-1], "label"]].sum().astype(int),
    )
    is_test = is_in_test_split(rows)
    if (
        min(rows["label"][split_mask].nunique() for split_mask in (is_test, ~is_test))
        < 2
    ):
        return (
            day,
            "one_class" if len(rows) else "not_ready",
            *counts,
            None,
            None,
            None,
            None,
        )
    report = {
        term: value
        for fit_name, term, value in _build_expected_report(rows)
        if fit_name == "train"
    }
    intercept, stress_coef, auc, ks = (
        report[term] for term in ("intercept", FEATURE_COLUMNS[-1], "auc", "ks")
    )
    is_plausible = (
        intercept < 0 < stress_coef and 0.6 <= auc <= 0.9 and 0.2 <= ks <= 0.8
    )
    return (
        day,
        "done" if is_plausible else "implausible",
        *counts,
        intercept,
        stress_coef,
        auc,
        ks,
    )
