"""Helpers for building column expressions."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, from_json, inline, lit, struct, when

type ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a constant array or struct that is constant-folded into a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so expensive expressions are not re-evaluated.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate that references it. Filters on generator output columns are not pushed below the generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed_struct = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*passthrough_cols, inline(array(computed_struct)))
