"""Strict parsing of the top-level members of a JSON object.

``from_json`` ignores trailing content after the first value and, with a string schema, does not distinguish ``"12"``
from ``12`` and normalizes ``1.50`` to ``1.5``. Preprocessing the input preserves this information. Every string is
prefixed with a type marker, and every number is quoted and prefixed with a different marker to keep its original
text. The message is wrapped in an array that ends with an untagged sentinel object, which is parsed as the second
element only if the message was exactly one value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    size,
    substr,
    when,
)

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_MARKER = "s"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_NUMBER_MARKER = "n"
_STRING_TAIL = r'(?:[^"\\]++|\\.)*+"'
_NUMBER = r"NaN|-?Infinity|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Matches are contiguous and skip over entire string literals. A number used as an object key stays unquoted.
_UP_TO_NUMBER = rf'\G((?:[^"\d\-NI]++|"{_STRING_TAIL})*+)({_NUMBER})(?!\s*+:)'
_MARKED_TOKEN = rf'"{_NUMBER_MARKER}([^"]*+)"|("){_STRING_MARKER}({_STRING_TAIL})'
_END_SENTINEL = "end"


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | text.rlike(r"^\s*+\z")


def parse_json_strict(text: Column) -> Column:
    """Parse JSON text into the format that ``object_members`` expects. Assign the result to its own column."""
    tagged_json = regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1')
    tagged_json = regexp_replace(tagged_json, _UP_TO_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    wrapped_json = concat(lit("["), tagged_json, lit(f',{{"{_END_SENTINEL}":0}}]'))
    return from_json(wrapped_json, "array<map<string,string>>", JSON_OPTIONS)


def object_members(parsed: Column) -> Column:
    """Return the tagged names and values in source order, including duplicates; null unless the text was one object."""
    is_single_object = (size(parsed) == 2) & map_contains_key(
        get(parsed, 1), _END_SENTINEL
    )
    return when(is_single_object, get(parsed, 0))


def get_last_member(members: Column, name: str) -> Column:
    """Return the tagged value of the last occurrence of ``name``; null if it is missing or JSON null."""
    position_from_end = array_position(
        reverse(map_keys(members)), _STRING_MARKER + name
    )
    return get(map_values(members), (size(members) - position_from_end).cast("int"))


def is_last_occurrence(names: Column, index: Column) -> Column:
    """Return whether the member at the 0-based ``index`` is the last one with its name."""
    return ~array_contains(F.slice(names, index + 2, size(names)), get(names, index))


def member_name(tagged_name: Column) -> Column:
    """Return a member's name without the type marker."""
    return substr(tagged_name, lit(len(_STRING_MARKER) + 1))


def member_number(tagged_value: Column) -> Column:
    """Return a number's original text, including unquoted NaN and Infinity; null for any other value."""
    return when(
        tagged_value.startswith(_NUMBER_MARKER),
        substr(tagged_value, lit(len(_NUMBER_MARKER) + 1)),
    )


def member_text(tagged_value: Column) -> Column:
    """Return a string's content, or any other value as compact JSON with its original number formatting."""
    return (
        when(tagged_value.startswith(_STRING_MARKER), member_name(tagged_value))
        .when(tagged_value.startswith(_NUMBER_MARKER), member_number(tagged_value))
        .otherwise(
            _unescape_surrogates(regexp_replace(tagged_value, _MARKED_TOKEN, "$1$2$3"))
        )
    )


def member_type(tagged_value: Column) -> Column:
    """Return the JSON type of a tagged value."""
    return (
        when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith(_STRING_MARKER), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _unescape_surrogates(json_text: Column) -> Column:
    """Decode the unnecessary surrogate pair escapes that Spark writes for non-BMP characters.

    All other backslashes and quotes are escaped again, and the result is parsed as a JSON string.
    """
    escaped = replace(json_text, lit("\\\\"), lit(r"\u005c\u005c"))
    escaped = regexp_replace(escaped, r'\\(?!u005c|uD[89A-F])|"', r"\\$0")
    return get_json_object(concat(lit('["'), escaped, lit('"]')), "$[0]")
