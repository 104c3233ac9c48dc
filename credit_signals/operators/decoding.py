"""Decode topic messages into bronze rows. Malformed messages are never dropped."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    lit,
    octet_length,
    substring_index,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from credit_signals.functions.columns import is_true, with_columns_no_pushdown
from credit_signals.functions.json_objects import (
    JSON_OPTIONS,
    is_blank,
    get_last_member,
    member_number,
    member_text,
    object_members,
    parse_json_strict,
)
from credit_signals.functions.numeric import is_finite
from credit_signals.schemas import CORRUPT_RECORD, EVENT_SCHEMA, require_columns

# Matches the output of ``from_json`` when it coerces a fraction, zero, infinity or nested value to a string.
_REWRITTEN_VALUE_PATTERN = r'^(?:[\[{"]|-?0\z|-?\d++\.)'


def raw_transactions(
    messages: DataFrame, ingested_at: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one bronze row per message, with the ``keep`` columns, decoded event and ingestion time."""
    return with_ingestion_time(decode_events(messages, keep=keep), ingested_at)


def with_ingestion_time(
    events: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Add ``ingested_at``, defaulting to the current timestamp, evaluated once per run or micro-batch."""
    return events.withColumn(
        "ingested_at", current_timestamp() if ingested_at is None else lit(ingested_at)
    )


def decode_events(
    messages: DataFrame, schema: StructType = EVENT_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message's JSON ``value`` using a flat ``schema`` of numeric and string fields.

    Fields are matched by exact top-level key, and duplicate keys resolve to the last value. A numeric field
    of the wrong type becomes null, and the raw message is stored in ``_corrupt_record``. A message that is not
    a single JSON object is also stored there, with all its fields null. A blank message decodes to all nulls.
    """
    require_columns(messages, ["value", *keep], "the message feed")
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    string_names = [field.name for field in schema if field not in numeric_fields]
    raw_json = col("_text")
    fast_parsed = col("_quick")
    members = col("_members")
    use_fast_path = col("_settled")

    parse_schema = StructType([*schema, StructField(CORRUPT_RECORD, StringType())])
    options = {**JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD}
    parsed = (
        messages.select(*keep, col("value").cast("string").alias("_text"))
        .withColumn("_quick", from_json(raw_json, parse_schema, options))
        .withColumn(
            "_settled",
            _is_fast_path_safe(raw_json, fast_parsed, numeric_fields, string_names)
            | is_blank(raw_json),
        )
        .withColumn("_strict", when(~use_fast_path, parse_json_strict(raw_json)))
        .withColumn("_members", object_members(col("_strict")))
        .withColumns(
            {f"_last_{name}": get_last_member(members, name) for name in schema.names}
        )
    )

    columns = {
        name: when(use_fast_path, fast_parsed[name]).otherwise(
            member_text(col(f"_last_{name}"))
        )
        for name in string_names
    }
    corrupt_conditions = [members.isNull()]
    for field in numeric_fields:
        raw_value = col(f"_last_{field.name}")
        numeric_value = member_number(raw_value).try_cast(field.dataType)
        columns[field.name] = when(use_fast_path, fast_parsed[field.name]).otherwise(
            numeric_value
        )
        corrupt_conditions.append(raw_value.isNotNull() & numeric_value.isNull())
    columns[CORRUPT_RECORD] = when(
        ~use_fast_path & reduce(or_, corrupt_conditions), raw_json
    )
    return with_columns_no_pushdown(parsed, columns).select(*keep, *parse_schema.names)


def _is_fast_path_safe(
    raw_json: Column,
    fast_parsed: Column,
    numeric_fields: Sequence[StructField],
    string_names: Sequence[str],
) -> Column:
    """Return whether the ``from_json`` result can be used as is, which holds for nearly all messages.

    Strict parsing is needed if the object may have trailing content, a field has the wrong type (a later duplicate
    key may override it), a number is NaN or infinite, or a string may have been coerced from another type.
    """
    ends_at_first_brace = octet_length(
        substring_index(raw_json, "}", 1)
    ) + 1 == octet_length(raw_json)
    finite_checks = [
        fast_parsed[field.name].isNull() | is_finite(fast_parsed[field.name])
        for field in numeric_fields
    ]
    string_checks = [
        fast_parsed[name].isNull() | ~fast_parsed[name].rlike(_REWRITTEN_VALUE_PATTERN)
        for name in string_names
    ]
    return is_true(
        reduce(
            and_,
            finite_checks + string_checks,
            ends_at_first_brace & fast_parsed[CORRUPT_RECORD].isNull(),
        )
    )
