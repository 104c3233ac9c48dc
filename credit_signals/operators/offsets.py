"""Find messages that have not been ingested yet, without shuffling the payloads of those that have.

Offsets are compared as bitmasks, one per block of 64 offsets in a topic partition. Offsets may have gaps and may
have been ingested in any order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
)

from credit_signals.schemas import MESSAGE_POSITION_COLUMNS
from credit_signals.settings import BROADCAST_IDS

_PARTITION, _OFFSET = MESSAGE_POSITION_COLUMNS
_BLOCK_BITS = 6


def find_pending_blocks(messages_df: DataFrame, ingested_df: DataFrame) -> DataFrame:
    """Return the blocks with offsets in ``messages_df`` but not ``ingested_df``, each with a bitmask of those offsets."""
    block_key = col(_PARTITION).alias("_partition"), _offset_block_id().alias("_block")
    source_bits_df = messages_df.select(*block_key, _offset_bitmask().alias("sent"))
    ingested_bits_df = ingested_df.select(*block_key, _offset_bitmask().alias("held"))
    pending_mask = bit_or("sent").bitwiseAND(
        bitwise_not(coalesce(bit_or("held"), lit(0)))
    )
    grouped_by_block = source_bits_df.unionByName(
        ingested_bits_df, allowMissingColumns=True
    ).groupBy("_partition", "_block")
    return grouped_by_block.agg(pending_mask.alias("_pending")).filter(
        col("_pending") != 0
    )


def select_pending_messages(messages_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return the messages marked as pending in ``blocks_df``, a materialized result of ``find_pending_blocks``.

    New messages are clustered at the end of a feed, so they are rebalanced to spread decoding across all tasks.
    """
    if blocks_df.count() * len(blocks_df.columns) <= BROADCAST_IDS.of(
        messages_df.sparkSession
    ):
        blocks_df = broadcast(blocks_df)
    in_block = col(_PARTITION).eqNullSafe(
        col("_partition")
    ) & _offset_block_id().eqNullSafe(col("_block"))
    is_pending = col("_pending").bitwiseAND(_offset_bitmask()) != 0
    return messages_df.join(blocks_df, in_block & is_pending, "left_semi").hint(
        "rebalance", *MESSAGE_POSITION_COLUMNS
    )


def _offset_block_id() -> Column:
    return shiftright(_OFFSET, _BLOCK_BITS)


def _offset_bitmask() -> Column:
    bit_index = pmod(coalesce(_OFFSET, lit(0)), 2**_BLOCK_BITS).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
