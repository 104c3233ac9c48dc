"""Prefilter a large table before a join using a Bloom filter of bounded size."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from credit_signals.settings import BROADCAST_IDS

# Each key sets this many bits in one 64-bit word. At this many keys per word, the false positive rate is about 3%.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 8


def bloom_capacity(spark: SparkSession) -> int:
    """Return the maximum number of keys for which ``bloom_prefilter`` keeps a low false positive rate."""
    return BROADCAST_IDS.of(spark) * _KEYS_PER_WORD


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    ``n_keys`` is the approximate number of keys in ``keys_df``. The filter is a broadcast table of 64-bit words
    that never exceeds the broadcast limit, regardless of the number of keys.
    """
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    bit_positions = [
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    n_words = max(1, min(n_keys, BROADCAST_IDS.of(df.sparkSession)))
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), n_words)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
