"""Generators for Parquet test datasets. All rows, including the malformed text, are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_DATE = pa.date32()
_EVENT_FIELD_TYPES = {
    "transaction_id": _LONG,
    "account_id": _LONG,
    "amount": _DOUBLE,
    "merchant_id": _TEXT,
    "transaction_type": _TEXT,
    "timestamp": _TEXT,
}
_SNAPSHOT_FIELD_TYPES = {
    "account_id": _LONG,
    "process_date": _DATE,
    "spend_30d": _DOUBLE,
    "txn_count_30d": _LONG,
}

SCHEMAS = {
    "txn_messages": {
        "topic_offset": _LONG,
        "topic_partition": _LONG,
        "broker_time": _TIMESTAMP,
        "value": _TEXT,
    },
    "bronze_transactions": {**_EVENT_FIELD_TYPES, "ingested_at": _TIMESTAMP},
    "gold_snapshots": {
        **_SNAPSHOT_FIELD_TYPES,
        "avg_amount_30d": _DOUBLE,
        "spend_volatility_30d": _DOUBLE,
        "merchant_diversity_30d": _LONG,
        "recency_days": _INT,
        "low_activity_flag_30d": _INT,
        "high_value_txn_ratio_30d": _DOUBLE,
    },
    "labelled_features": {
        **_SNAPSHOT_FIELD_TYPES,
        "spend_per_txn_30d": _DOUBLE,
        "recency_days_is_inactive_30d": _INT,
        "observed_default_flag": _INT,
    },
    "default_events": {
        "notice_id": _LONG,
        "account_id": _LONG,
        "default_date": _DATE,
        "reported_at": _TIMESTAMP,
    },
    "pd_scores": {
        "account_id": _LONG,
        "score_date": _DATE,
        "model_version": _TEXT,
        "y_score": _DOUBLE,
        "y_true": _INT,
    },
    "model_coefficients": {
        "model_version": _TEXT,
        "feature": _TEXT,
        "coefficient": _DOUBLE,
    },
}

NAN, INF = math.nan, math.inf
HOT_ACCOUNT_ID = 7

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "yesterday",
    "2024",
    "2024-3-5",
    "2024-02-30",
    "2024-03-05T10:00",
    "2024-03-05T24:00:00",
    "2024-03-05T10:00:00+0530",
    "2024-03-05T10:00:00Z\n",
    "2024-03-05",
    "  2024-03-05 10:00:00 ",
    "2024-03-05T10:00:00.1234569Z",
    "2024-03-01T00:00:00Z",
    "2024-02-29T23:59:59.999999Z",
    "2024-02-29T16:00:00-08:00",
    "2024-03-31T00:00:00Z",
    "2024-03-31T00:00:00.000001Z",
    "2024-04-01T05:29:59+05:30",
    "2024-04-01T00:00:00Z",
    "1969-12-31T23:59:59.5Z",
    "2025-02-01T12:00:00Z",
]
EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -25.0,
    0.004,
    0.005,
    1.005,
    1.006,
    2.675,
    1e16,
    1e18,
    40000.0,
    40000.01,
]
MERCHANTS = [
    None,
    "",
    "shop",
    "Shop",
    "shop ",
    "café",
    "café",
    "～",
    "\U0001f6d2",
    "m1",
    "m2",
]
TRANSACTION_TYPES = [
    None,
    "UPI",
    " upi ",
    "Card",
    "NETBANKING",
    "ATM",
    "WALLET",
    "upı",
    "\tATM",
]
# Synthetic malformed message payloads.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \n\t",
    "ping",
    "{}",
    "null",
    "12",
    '[{"transaction_id": 1, "account_id": 2}]',
    '{"transaction_id": 1, "account_id": 2',
    '{"transaction_id": 1, "account_id": 2} and more',
    '{"transaction_id": 1}{"account_id": 2}',
    "{'transaction_id': 1}",
    '{"transaction_id": "1", "account_id": 2, "merchant_id": 77}',
    '{"transaction_id": 1.5, "account_id": 2, "amount": true}',
    '{"transaction_id": 1, "account_id": 2, "amount": "NaN"}',
    '{"transaction_id": "x", "transaction_id": 5, "account_id": 2, "amount": 3, "timestamp": "2024-04-20"}',
    '{"transaction_id": 5, "account_id": 2, "account_id": "x"}',
    '{"\\u0061mount": 4, "Amount": 5, "device": {"amount": 0}, "tags": ["a}"], "seen": false} ',
]


def write_dataset(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write one Parquet file per table to ``data_dir``. Unspecified tables are written empty."""
    for table_name, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True))
            for row in rows_by_table.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    """Write small tables with many nulls, ties, duplicates and boundary values, skewed towards one hot account."""
    rng = random.Random(seed)
    bronze_rows = _generate_bronze_rows(rng)
    return write_dataset(
        data_dir,
        bronze_transactions=bronze_rows,
        txn_messages=_generate_messages(rng, bronze_rows),
        gold_snapshots=_generate_gold_rows(rng),
        labelled_features=_generate_labelled_rows(rng),
        default_events=_generate_notice_rows(rng),
        pd_scores=_generate_score_rows(rng),
        model_coefficients=[
            ("full", "intercept", -3.0),
            ("full", "spend_per_txn_30d", 1.7e-5),
            ("full", "txn_count_30d", -0.071),
            ("full", "recency_days_is_inactive_30d", 0.73),
            ("full", "behavioral_stress_flag", 1.13),
            ("flat", "intercept", -2.0),
            ("flat", "txn_count_30d", NAN),
            ("steep/v 2", "spend_per_txn_30d", 1.0),
            ("steep/v 2", "intercept", -30000.0),
            ("007", "shoe_size", 4.0),
            ("", "txn_count_30d", 0.5),
        ],
    )


def _sample_with_outliers(
    rng: random.Random,
    typical_value: object,
    outliers: list,
    outlier_rate: float = 0.15,
) -> object:
    return rng.choice(outliers) if rng.random() < outlier_rate else typical_value


def _generate_event(rng: random.Random, event_time: datetime) -> tuple:
    return (
        _sample_with_outliers(rng, rng.randrange(600), [None, 2**62], 0.04),
        rng.choice(
            [
                HOT_ACCOUNT_ID,
                rng.randrange(12),
                _sample_with_outliers(rng, rng.randrange(150), [None, -3, 2**40]),
            ]
        ),
        _sample_with_outliers(
            rng,
            rng.choice([10.0, 10.0, 40.0, 45000.0, rng.randrange(1, 10**7) / 100]),
            EDGE_CASE_AMOUNTS,
        ),
        rng.choice(MERCHANTS),
        rng.choice(TRANSACTION_TYPES),
        _sample_with_outliers(rng, event_time.isoformat(), EDGE_CASE_TIMESTAMPS, 0.25),
    )


def _generate_bronze_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        event_time = datetime(2023, 12, 30, tzinfo=UTC) + timedelta(
            2 * rng.randrange(50), hours=rng.choice([0, 9, 23])
        )
        event = _generate_event(rng, event_time)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            rows.append(
                (
                    *event,
                    event_time
                    + timedelta(hours=rng.choice([0, 1, 1, 24, 25, 24 * 20])),
                )
            )
    duplicate = (900, 8, 1.006, "shop", "UPI", "2024-03-20")
    early = datetime(2024, 3, 20, tzinfo=UTC)
    late = datetime(2024, 4, 2, tzinfo=UTC)
    large_amount_rows = [
        (901 + index, 200, 9e15 + 1e13 * index, "bank", "ATM", "2024-03-10", early)
        for index in range(12)
    ]
    return (
        rows
        + large_amount_rows
        + [(*duplicate, early)] * 40
        + [(*duplicate, late), (*duplicate[:2], 1.007, *duplicate[3:], late)]
    )


def _generate_messages(rng: random.Random, bronze_rows: list[tuple]) -> list[tuple]:
    messages = []
    for offset in range(400):
        broker_time = datetime(2024, 4, 3, tzinfo=UTC) + timedelta(
            3 * rng.randrange(10), minutes=rng.choice([0, 59, 60])
        )
        event = _sample_with_outliers(
            rng,
            _generate_event(
                rng, broker_time - timedelta(hours=rng.choice([0, 24, 25]))
            ),
            [bronze_rows[offset][:6]],
            0.3,
        )
        payload = json.dumps(
            dict(zip(_EVENT_FIELD_TYPES, event, strict=True)),
            ensure_ascii=rng.random() < 0.5,
        )
        redelivery_candidates = [message[3] for message in messages] or [payload]
        payload = (
            EDGE_CASE_PAYLOADS[offset]
            if offset < len(EDGE_CASE_PAYLOADS)
            else _sample_with_outliers(rng, payload, redelivery_candidates)
        )
        messages.append((offset * 2, rng.randrange(3), broker_time, payload))
    return messages


def _generate_gold_rows(rng: random.Random) -> list[tuple]:
    snapshot_dates = [
        (7, 31),
        (8, 31),
        (10, 31),
        (11, 30),
        (12, 22),
        (12, 26),
        (12, 27),
        (12, 28),
        (12, 31),
    ]
    rows = []
    for month, day in snapshot_dates:
        spends = [
            2.01,
            80000.0,
            80000.01,
            70000.01,
            35000.0,
            35000.005,
            45000.0,
            500.0,
            1234.56,
        ]
        outlier_spends = [None, NAN, INF] + ([-2.01, -0.004] if day == 22 else [])
        outlier_rate = 0.2 if day in (22, 26) else 0.02
        for _ in range(4 if day == 27 else 140):
            spend = _sample_with_outliers(
                rng,
                rng.choice([*spends, rng.randrange(10**7) / 100]),
                outlier_spends,
                outlier_rate,
            )
            txn_count = _sample_with_outliers(
                rng, rng.randint(1, 4), [None, 0] + [-1] * (month == 7) * 4, 0.04
            )
            rows.append(
                (
                    _sample_with_outliers(
                        rng, rng.randrange(200), [None, HOT_ACCOUNT_ID], 0.05
                    ),
                    date(2023, month, day),
                    spend,
                    txn_count,
                    _sample_with_outliers(
                        rng,
                        rng.choice([5.0, 20.0, 22500.0]),
                        [None, NAN, INF, 0.0, -1.0],
                    ),
                    _sample_with_outliers(rng, rng.random() * 900, [None, NAN, -1.0]),
                    _sample_with_outliers(rng, rng.randrange(5), [None]),
                    rng.choice([None, -2, 0, 5, 30, 31, 60]),
                    rng.randrange(2),
                    rng.choice([0.0, 0.25]),
                )
            )
    return rows


def _generate_labelled_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for account_index in range(500):
        month = rng.choice([1, 3, 8, 10, 12])
        spend_per_txn = _sample_with_outliers(
            rng,
            rng.randrange(6 * 10**6) / 100,
            [None, NAN, INF, 0.0, 35000.0, 40000.0],
            0.25,
        )
        txn_count = _sample_with_outliers(rng, rng.randint(1, 5), [None, 0, -1], 0.05)
        inactive_flag = _sample_with_outliers(
            rng, int(rng.random() < 0.3), [None, 2], 0.05
        )
        defaulted = month != 12 and rng.random() < (0.4 if inactive_flag else 0.1)
        spend = _sample_with_outliers(
            rng, rng.choice([100.0, rng.random() * 1e5]), [None, NAN, -INF, -4.0]
        )
        label = _sample_with_outliers(rng, int(defaulted), [None, 2, -1], 0.05)
        rows.append(
            (
                account_index - 5,
                date(2021, month, 31),
                spend,
                txn_count,
                spend_per_txn,
                inactive_flag,
                label,
            )
        )
    return [*rows, (2**40, date(2021, 5, 31), None, None, None, None, None)]


def _generate_notice_rows(rng: random.Random) -> list[tuple]:
    boundary_dates = [
        date(2023, 12, 31) + timedelta(days)
        for days in (0, 1, 91, 92, 183, 184, 365, 366, 456, 457)
    ]
    rows = []
    for notice_id in range(110):
        default_date = _sample_with_outliers(
            rng,
            date(2023, 7, 1) + timedelta(rng.randrange(700)),
            [None, *boundary_dates],
            0.4,
        )
        reported_at = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
            rng.choice([-300, -300, -1, 0, 9])
        )
        rows += [
            (
                notice_id,
                _sample_with_outliers(rng, rng.randrange(220), [None], 0.05),
                default_date,
                reported_at,
            )
        ] * rng.choice([1, 1, 2])
    return rows


def _generate_score_rows(rng: random.Random) -> list[tuple]:
    edge_case_scores = [None, NAN, INF, -INF, -0.1, 1.1, 0.0, 1.0, 0.02, 0.05, 0.15]
    rows = []
    for month in (1, 2, 4):
        for version, digits in (("champion", 2), ("challenger", 9)):
            for _ in range(160):
                score = max(
                    round(rng.random() ** 4, digits), 0.01 if digits == 2 else 0
                )
                label = _sample_with_outliers(
                    rng, int(rng.random() < 0.1 + score / 2), [None, 2], 0.05
                )
                rows.append(
                    (
                        rng.randrange(110),
                        date(2024, month, 15),
                        version,
                        _sample_with_outliers(rng, score, edge_case_scores),
                        label,
                    )
                )
    march_date = date(2024, 3, 15)
    rows += [(account_id, march_date, "champion", NAN, 1) for account_id in range(3)]
    rows += [
        (account_id, march_date, "constant", 0.1, int(account_id % 5 == 0))
        for account_id in range(70)
    ]
    rows += [
        (account_id, march_date, "no defaults", account_id / 16, 0)
        for account_id in range(9)
    ]
    rows += [
        (account_id, march_date, "inverted", account_id / 16, int(account_id < 2))
        for account_id in range(6)
    ]
    return [*rows, (1, march_date, "Champion", 0.3, 1)]
