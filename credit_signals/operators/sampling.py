"""Training row selection, and stratified train/test splits and folds with exact class counts."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    get,
    row_number,
    substring,
    when,
    zeroifnull,
)

from credit_signals.functions.columns import flag, nested_literal
from credit_signals.functions.draws import SEED, keyed_digest
from credit_signals.functions.numeric import is_finite, is_valid_label
from credit_signals.schemas import ACCOUNT_ID, LABEL, MODEL_INPUTS, require_columns

TEST_SIZE = 0.3
TRAIN, TEST = "train", "test"

# Digests are uniformly distributed, so their leading hex digits give 4,096 evenly sized buckets without a sort.
_BUCKET_HEX_DIGITS = 3
_NUM_BUCKETS = 16**_BUCKET_HEX_DIGITS


def has_finite_inputs(inputs: Sequence[str] = MODEL_INPUTS) -> Column:
    """Return whether every column in ``inputs`` is non-null and finite."""
    return reduce(and_, map(is_finite, inputs))


def filter_trainable_rows(
    accounts_df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, label: str = LABEL
) -> DataFrame:
    """Keep the rows with finite inputs and a label of 0 or 1."""
    require_columns(accounts_df, [*inputs, label], "the training set")
    return accounts_df.filter(has_finite_inputs(inputs) & is_valid_label(label))


def drop_ambiguous_accounts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null account id, and all rows of an account that is duplicated within a ``by`` group."""
    key_cols = [*by, ACCOUNT_ID]
    non_key_aggs = [
        F.max(name).alias(name) for name in df.columns if name not in key_cols
    ]
    counts_df = (
        df.filter(col(ACCOUNT_ID).isNotNull())
        .groupBy(*key_cols)
        .agg(count("*").alias("_rows"), *non_key_aggs)
    )
    return counts_df.filter(col("_rows") == 1).select(*df.columns)


def stratified_split(
    df: DataFrame,
    key: str = ACCOUNT_ID,
    label: str = LABEL,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column (``test`` or ``train``) to rows with a unique ``key`` and a ``label`` of 0 or 1.

    The test set has ``test_size`` of the rows, rounded up, and the same default rate as the full dataset,
    to the nearest row. ``randomSplit`` and ``sampleBy`` are only approximate, and depend on row order.
    """
    ranked_df, (non_defaults, defaults) = _add_random_class_positions(
        df, key, label, seed
    )
    total_rows = non_defaults + defaults
    test_rows = math.ceil(Fraction(str(test_size)) * total_rows)
    test_defaults = math.floor(
        Fraction(test_rows * defaults, total_rows or 1) + Fraction(1, 2)
    )
    class_test_rows = when(col(label) == 1, test_defaults).otherwise(
        test_rows - test_defaults
    )
    split = when(col("_position") < class_test_rows, TEST).otherwise(TRAIN)
    return ranked_df.select(*df.columns, split.alias("split"))


def assign_stratified_folds(
    df: DataFrame,
    num_folds: int = 5,
    key: str = ACCOUNT_ID,
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``fold`` column, assigned round-robin within each class."""
    ranked_df, _ = _add_random_class_positions(df, key, label, seed)
    return ranked_df.select(
        *df.columns, (col("_position") % num_folds).cast("int").alias("fold")
    )


def _add_random_class_positions(
    df: DataFrame, key: str, label: str, seed: int
) -> tuple[DataFrame, list[int]]:
    """Add each row's zero-based ``_position`` in a seeded random order of its class, and return both class sizes.

    One scan of key and label counts the rows in a fixed number of buckets, so rows are only sorted within a bucket.
    """
    hash_bucket = zeroifnull(
        conv(substring("_digest", 1, _BUCKET_HEX_DIGITS), 16, 10).cast("int")
    )
    hashed_df = df.withColumn("_digest", keyed_digest("split", seed, key))
    bucketed_df = hashed_df.withColumn(
        "_band", flag(col(label) == 1) * _NUM_BUCKETS + hash_bucket
    )
    bucket_sizes = np.zeros((2, _NUM_BUCKETS), np.int64)
    for bucket, size in bucketed_df.groupBy("_band").count().collect():
        bucket_sizes.flat[bucket] = size
    bucket_offsets = nested_literal(
        (bucket_sizes.cumsum(axis=1) - bucket_sizes).ravel().tolist(), "array<long>"
    )
    position_in_bucket = (
        row_number().over(Window.partitionBy("_band").orderBy("_digest", key)) - 1
    )
    return (
        bucketed_df.withColumn(
            "_position", get(bucket_offsets, "_band") + position_in_bucket
        ),
        bucket_sizes.sum(axis=1).tolist(),
    )
