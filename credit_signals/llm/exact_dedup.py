"""Exact deduplication of documents, within a corpus and against previously indexed corpora.

The history index is a minimal perfect hash over distinct SHA-256 digests, split into shards of bounded size. Each slot
stores the full digest and the ID of the canonical (retained) document. Lookups compare all 32 bytes, so a slot
collision cannot cause a false positive. Text is never shuffled, and duplicates are counted map-side before their
digests are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    lower,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from credit_signals.llm.joins import join_lookup_table
from credit_signals.llm.perfect_hash import PerfectHash
from credit_signals.llm.shards import probe_shards, stream_shards
from credit_signals.llm.text import null_to_empty
from credit_signals.sources.workspace import materialize

SHARD_SLOTS = 65_536

_DIGEST_BYTES = 32
_PROBES_PER_TASK = 1_000_000
_SHARD_SCHEMA = (
    "shard long, level_bits array<long>, bits binary, digests binary, winners binary"
)


@dataclass(frozen=True)
class DigestIndex:
    """Index of previously seen texts. To persist it, write ``shards`` as a table; to reload it, pass that table in."""

    shards: DataFrame

    @classmethod
    def build(cls, digests: DataFrame, shard_slots: int = SHARD_SLOTS) -> "DigestIndex":
        """Index the output of ``text_digests``, keeping the largest ID per digest. Rows with a null ID are dropped."""
        canonical = materialize(
            digests.dropna().groupBy("digest").agg(F.max("id").alias("winner"))
        )
        n_shards = max(1, math.ceil(canonical.count() / shard_slots))
        shards = stream_shards(
            canonical.withColumn("shard", _digest_shard_id(n_shards)),
            _build_shard,
            _SHARD_SCHEMA,
        )
        return cls(materialize(shards.withColumn("n_shards", lit(n_shards))))

    def entries(self) -> DataFrame:
        """Return every ``digest`` in the index with the ``id`` of its canonical document."""
        return self.shards.select("digests", "winners").mapInArrow(
            _explode_slots, "id long, digest binary"
        )

    def extended(
        self, digests: DataFrame, shard_slots: int = SHARD_SLOTS
    ) -> "DigestIndex":
        """Return a new index with the output of ``text_digests`` added. Existing digests keep their canonical ID.

        A perfect hash does not support inserts, so it is rebuilt from its entries; the original texts are not needed.
        """
        combined = (
            self.entries()
            .withColumn("known_as", col("id"))
            .unionByName(digests, allowMissingColumns=True)
        )
        canonical = combined.groupBy("digest").agg(
            coalesce(F.max("known_as"), F.max("id")).alias("id")
        )
        return self.build(canonical, shard_slots)

    def winners_of(self, digest_counts: DataFrame, max_rows: int) -> DataFrame:
        """Add the canonical ID as ``winner`` to ``(digest, group_size)`` rows, or null if the digest is not indexed.

        ``max_rows`` is an upper bound on the input row count, used to choose the number of shard replicas.
        """
        n_shards = self.shards.agg(F.max("n_shards")).first()[0] or 1
        return probe_shards(
            self.shards,
            digest_counts.withColumn("shard", _digest_shard_id(n_shards)),
            _load_shard_lookup,
            "digest binary, group_size long, winner long",
            salt=col("digest"),
            replicas=max(1, math.ceil(max_rows / n_shards / _PROBES_PER_TASK)),
        )


def text_digests(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's ``id`` and the SHA-256 ``digest`` of its full UTF-8 text. Null text is treated as empty."""
    digest = unhex(sha2(null_to_empty(text_col), 256))
    return docs.select(col(id_col).cast("long").alias("id"), digest.alias("digest"))


def find_exact_duplicates(
    docs: DataFrame,
    history: DigestIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_slots: int = SHARD_SLOTS,
) -> DataFrame:
    """Map each row to the canonical document among those with identical text.

    A text found in ``history`` maps to the document recorded there. Remaining rows are grouped by digest and the
    largest ID is kept. If ``history`` is omitted, it is built from the documents with an ID at or above the mean, so
    the largest ID is kept in every group.

    Returns one row per input row: the ID, ``keep_id``, ``group_size`` (rows in ``docs`` with that text), ``kept``,
    ``text_sha256`` and ``in_history``. Null text is treated as empty. Fully duplicated rows are each counted and get
    the same result. A row with a null ID is kept only if every row with the same text has a null ID.
    """
    digests = materialize(text_digests(docs, id_col, text_col))
    n_rows, mean_id = digests.agg(
        count("*"), avg(col("id").cast("decimal(28)")).cast("long")
    ).first()
    history = history or DigestIndex.build(
        digests.filter(col("id") >= lit(mean_id)), shard_slots
    )
    digest_counts = digests.groupBy("digest").agg(count("*").alias("group_size"))
    joined = materialize(
        join_lookup_table(digests, history.winners_of(digest_counts, n_rows), "digest")
    )
    in_history = col("winner").isNotNull()
    matched = joined.filter(in_history).withColumn("keep_id", col("winner"))
    unmatched = joined.filter(~in_history)
    grouped = join_lookup_table(
        unmatched,
        unmatched.groupBy("digest").agg(F.max("id").alias("keep_id")),
        "digest",
    )
    return matched.unionByName(grouped).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        in_history.alias("in_history"),
    )


def _digest_shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("digest"), n_shards)


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, _DIGEST_BYTES // 8)


def _build_shard(
    shard: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = pa.Table.from_batches(batches)
    keys = _digests_to_keys(b"".join(entries["digest"].to_pylist()))
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    slots = {
        "digests": keys[slot_order].tobytes(),
        "winners": entries["winner"].to_numpy()[slot_order].tobytes(),
    }
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard, **perfect_hash._asdict(), **slots}]
    )


def _explode_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for digests, canonical_ids in zip(batch["digests"], batch["winners"]):
            ids = np.frombuffer(canonical_ids.as_py(), np.int64)
            slots = pa.Array.from_buffers(
                pa.binary(_DIGEST_BYTES), len(ids), [None, digests.as_buffer()]
            )
            yield pa.record_batch({"id": ids, "digest": slots.cast(pa.binary())})


def _load_shard_lookup(parts: list[dict]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    if not parts:
        return lambda probes: probes.append_column(
            "winner", pa.nulls(probes.num_rows, pa.int64())
        )
    (shard,) = parts
    perfect_hash = PerfectHash(shard["level_bits"], shard["bits"])
    digests = _digests_to_keys(shard["digests"])
    canonical_ids = np.frombuffer(shard["winners"], np.int64)

    def lookup(probes: pa.RecordBatch) -> pa.RecordBatch:
        keys = _digests_to_keys(b"".join(probes["digest"].to_pylist()))
        slots = perfect_hash.slots(keys)
        is_member = (slots >= 0) & (digests[slots] == keys).all(axis=1)
        return probes.append_column(
            "winner", pa.array(canonical_ids[slots], mask=~is_member)
        )

    return lookup
