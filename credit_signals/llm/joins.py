"""Join helpers that avoid shuffling a large table when the other side is small enough to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from credit_signals.distributed.skew import skew_aware_join
from credit_signals.settings import BROADCAST_IDS, IntSetting
from credit_signals.sources.workspace import materialize

# Maximum row count for broadcasting a narrow lookup table, such as digests and their canonical IDs.
MAX_BROADCAST_ROWS = IntSetting("spark.credit_signals.lookupRows", 200_000)


def join_lookup_table(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Inner-join ``df``, which may be skewed on any key, to a narrow ``lookup_df`` with one row per key.

    The lookup table is materialized and counted. If small, it is broadcast in full; otherwise only hot keys are.
    """
    materialized_lookup = materialize(lookup_df)
    if materialized_lookup.count() <= MAX_BROADCAST_ROWS.of(df.sparkSession):
        return df.join(broadcast(materialized_lookup), join_key)
    return skew_aware_join(df, materialized_lookup, join_key)


def semi_join_ids(df: DataFrame, include_df: DataFrame, id_col: str) -> DataFrame:
    """Return the rows of ``df`` whose ID is in ``include_df``, with all columns. Null IDs never match."""
    return _join_on_ids(df, include_df, id_col, "left_semi")


def anti_join_ids(df: DataFrame, exclude_df: DataFrame, id_col: str) -> DataFrame:
    """Return the rows of ``df`` whose ID is not in ``exclude_df``, with all columns. Rows with a null ID are kept."""
    return _join_on_ids(df, exclude_df, id_col, "left_anti")


def _join_on_ids(
    df: DataFrame, filter_df: DataFrame, id_col: str, how: str
) -> DataFrame:
    ids = materialize(filter_df.select(id_col))
    if ids.count() <= BROADCAST_IDS.of(df.sparkSession):
        ids = broadcast(ids)
    return df.join(ids, df[id_col] == ids[id_col], how)
