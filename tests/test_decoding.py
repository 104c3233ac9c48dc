"""Tests for decoding topic messages. The malformed messages are synthetic."""

import json
import math
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

from pyspark.sql.types import StructType

from credit_signals.operators.decoding import decode_events, raw_transactions
from credit_signals.operators.feed_audit import profile_message_fields
from credit_signals.schemas import EVENT_FIELDS
from tests.support.builders import messages
from tests.support.compare import assert_same_rows, collect_rows

CORRUPT, SOUND = True, False

DECODING_CASES = [
    (
        '{"transaction_id": 3000000000, "extra": 1}',
        {"transaction_id": 3 * 10**9},
        SOUND,
    ),
    (
        '{\n"amount" :12, "merchant_id": "caf\\u00e9 }"} ',
        {"amount": 12.0, "merchant_id": "café }"},
        SOUND,
    ),
    ('{"amount": NaN}', {"amount": math.nan}, SOUND),
    ('{"amount": -Infinity}', {"amount": -math.inf}, SOUND),
    ('{"Amount": 1, "device": {"amount": 2, "amount": 3}}', {}, SOUND),
    (
        '{"merchant_id": 77, "timestamp": {"a": [true]}}',
        {"merchant_id": "77", "timestamp": '{"a":[true]}'},
        SOUND,
    ),
    ('{"account_id": "x", "account_id": 2}', {"account_id": 2}, SOUND),
    ('{"account_id": 2, "account_id": null, "_corrupt_record": "x"}', {}, SOUND),
    *[
        (f'{{"merchant_id": {literal}}}', {"merchant_id": literal}, SOUND)
        for literal in (
            "1.50",
            "1e2",
            "-0",
            "NaN",
            "-Infinity",
            "1e999",
            "12345678901234567890.5",
            "false",
        )
    ],
    (
        r'{"merchant_id": [1.50, {"n1": "é🙂 \" \\uD83D \n\/"}]}',
        {"merchant_id": r'[1.50,{"n1":"é🙂 \" \\uD83D \n/"}]'},
        SOUND,
    ),
    *[
        (payload, {}, CORRUPT)
        for payload in (
            '{"amount": +INF}',
            '{"x": +Infinity}',
            '{"x": -INF}',
            "{1: 2}",
            '{"x": 01}',
        )
    ],
    (None, {}, SOUND),
    (" \r\n", {}, SOUND),
    ('{"account_id": 2, "account_id": "x"}', {}, CORRUPT),
    (
        '{"amount": "12.5", "account_id": 2, "merchant_id": "m"}',
        {"account_id": 2, "merchant_id": "m"},
        CORRUPT,
    ),
    ('{"amount": "NaN", "account_id": 2}', {"account_id": 2}, CORRUPT),
    ('{"transaction_id": 1.0, "account_id": 9223372036854775808}', {}, CORRUPT),
    ('{"merchant_id": "m"} tail', {}, CORRUPT),
    ('{"merchant_id": "m"},{"end":0}]', {}, CORRUPT),
    ('{"merchant_id": "m", "account_id": 2', {}, CORRUPT),
    ('[{"account_id": 2}]', {}, CORRUPT),
    ("{'account_id': 2}", {}, CORRUPT),
    ("null", {}, CORRUPT),
]

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
}


def generate_fuzzed_messages(count):
    """Generate JSON objects with duplicate keys and mixed types; about half get a random single-character edit."""
    rng = random.Random(3)
    values = [
        "1",
        "-7",
        "2.5",
        "NaN",
        "null",
        "true",
        '"3"',
        '"s"',
        '"a\\"}"',
        '"\\\\"',
        '[1,"]"]',
        '{"amount":1}',
    ]
    values += ["1.50", "1E2", "-Infinity", "[0.10, NaN]"]
    payloads = []
    for _ in range(count):
        members = [
            f'"{rng.choice([*EVENT_FIELDS, "x"])}":{rng.choice(values)}'
            for _ in range(rng.randrange(5))
        ]
        payload = "{" + ",".join(['"merchant_id":"m"', *members]) + "}"
        position = rng.randrange(len(payload) + 1)
        mutated = (
            payload[:position]
            + rng.choice(["", *'"{}[],:\\ '])
            + payload[position + rng.randrange(2) :]
        )
        payloads.append(rng.choice([payload, mutated]))
    return payloads


class RawJsonNumber(str):
    """A JSON number that preserves its original text."""


def as_written(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{as_written(key)}:{as_written(item)}" for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(as_written, value)) + "]"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def parse_json_object(payload):
    try:
        parsed = json.loads(payload)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def decode_in_python(payload):
    fields = parse_json_object(payload)
    if fields is None:
        return (None,) * 6 + (payload,)
    allowed_types = {
        "transaction_id": (int,),
        "account_id": (int,),
        "amount": (int, float),
    }
    invalid_fields = [
        name
        for name in allowed_types
        if fields.get(name) is not None
        and type(fields[name]) not in allowed_types[name]
    ]
    txn_id, account_id, amount = (
        None if name in invalid_fields else fields.get(name) for name in allowed_types
    )
    raw_values = map(
        json.loads(
            payload,
            parse_float=RawJsonNumber,
            parse_int=RawJsonNumber,
            parse_constant=RawJsonNumber,
        ).get,
        EVENT_FIELDS[3:],
    )
    string_values = [
        value if isinstance(value, str | None) else as_written(value)
        for value in raw_values
    ]
    return (
        txn_id,
        account_id,
        None if amount is None else float(amount),
        *string_values,
        payload if invalid_fields else None,
    )


def test_each_message_decodes_to_one_row(spark):
    decoded_df = decode_events(
        messages(spark, *[payload for payload, *_ in DECODING_CASES]), keep=["value"]
    )
    expected = [
        (payload, *map(fields.get, EVENT_FIELDS), payload if is_corrupt else None)
        for payload, fields, is_corrupt in DECODING_CASES
    ]
    assert_same_rows(decoded_df, expected)


def test_decoding_fuzzed_messages_matches_strict_parser(spark):
    payloads = generate_fuzzed_messages(4000)
    decoded_df = decode_events(
        messages(spark, *payloads).repartition(4), keep=["value"]
    )
    assert_same_rows(
        decoded_df, [(payload, *decode_in_python(payload)) for payload in payloads]
    )


def test_field_profile_counts_json_types_in_fuzzed_messages(spark):
    payloads = generate_fuzzed_messages(4000)
    members = (
        member
        for payload in payloads
        for member in (parse_json_object(payload) or {}).items()
    )
    expected = Counter(
        (name, JSON_TYPES.get(type(value), "object")) for name, value in members
    )
    profile_df = profile_message_fields(messages(spark, *payloads).repartition(4))
    assert {
        (name, json_type): count
        for name, json_type, count, *_ in collect_rows(profile_df)
    } == expected


def test_decodes_binary_payload_with_custom_schema(table):
    messages_df = table("value binary", [('{"branch": 4, "city": "Pune"}'.encode(),)])
    assert collect_rows(
        decode_events(messages_df, StructType.fromDDL("branch int, city string"))
    ) == [(4, "Pune", None)]


def test_rows_in_a_run_share_one_ingestion_timestamp(spark):
    raw_df = raw_transactions(messages(spark, "{}", "{}", None).repartition(3))
    [(ingested_at,)] = set(collect_rows(raw_df.select("ingested_at")))
    assert abs(datetime.now(UTC) - ingested_at.replace(tzinfo=UTC)) < timedelta(
        minutes=5
    )
