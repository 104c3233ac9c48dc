"""Column expressions for text processing, shared by several operators."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, regexp_count, translate

from credit_signals.functions.columns import ColumnOrName, as_column


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(as_column(text), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only, so that results do not depend on the locale or Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_ascii(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(string.whitespace))


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")
