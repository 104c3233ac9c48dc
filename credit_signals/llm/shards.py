"""Joins against structures that are stored as a few large rows per shard, such as an index or a count table."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, struct

from credit_signals.distributed.skew import hash_repartition


def stream_shards(
    df: DataFrame,
    process_shard: Callable[[int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``process_shard(shard, batches)`` for each value of the ``shard`` column.

    A shard's rows are streamed in batches, so they need not fit in memory. They are sorted by the integer
    columns in ``order``, each of which is constant within a batch.
    """
    sort_keys = ["shard", *order]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_on_key_change(batch, sort_keys)
        )
        for shard, shard_batches in groupby(
            chunks, lambda chunk: chunk["shard"][0].as_py()
        ):
            yield from process_shard(shard, shard_batches)

    return (
        hash_repartition(df, "shard")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(process_partition, schema)
    )


def probe_shards(
    stored_df: DataFrame,
    probe_df: DataFrame,
    load_shard: Callable[[list[dict]], Callable[[pa.RecordBatch], pa.RecordBatch]],
    schema: str,
    salt: Column,
    replicas: int,
) -> DataFrame:
    """Look up each row of ``probe_df`` in the rows of ``stored_df`` that have the same ``shard``.

    ``load_shard`` takes a shard's stored rows, possibly none, and returns a lookup function for a batch of probe rows.
    Each shard is replicated to ``replicas`` tasks, and its probe rows are split among them by the hash of ``salt``.
    """
    first_replica = col("shard") * replicas
    replicated_df = stored_df.select(
        explode(sequence(first_replica, first_replica + replicas - 1)).alias("shard"),
        lit(0).alias("is_probe"),
        struct(*stored_df.drop("shard").columns).alias("stored"),
    )
    salted_df = probe_df.select(
        (first_replica + pmod(F.hash(salt), replicas)).alias("shard"),
        lit(1).alias("is_probe"),
        struct(*probe_df.drop("shard").columns).alias("probe"),
    )

    def probe_shard(
        _: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stored_rows, lookup = [], None
        for batch in batches:
            if batch["is_probe"][0].as_py():
                lookup = lookup or load_shard(stored_rows)
                yield lookup(pa.RecordBatch.from_struct_array(batch["probe"]))
            else:
                stored_rows += batch["stored"].to_pylist()

    return stream_shards(
        replicated_df.unionByName(salted_df, allowMissingColumns=True),
        probe_shard,
        schema,
        order=["is_probe"],
    )


def _split_on_key_change(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    key_changed = np.any([np.diff(batch[key].to_numpy()) for key in keys], axis=0)
    for start, end in pairwise([0, *(np.flatnonzero(key_changed) + 1), batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)
