"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino, 2008).

Similar vectors rank a fixed set of pivots in a similar order. Each vector is therefore represented by its nearest
pivots, nearest first, and added with that position to each pivot's posting list. A query reads the posting lists of
its own nearest pivots to get the footrule distance to every vector, and only the top candidates are reranked exactly.

Vectors are hash-partitioned by id into segments of bounded size, each with its own inverted index. Each vector is
stored once, and neither a popular pivot nor a heavily duplicated vector causes task skew. Queries are sent to every
segment in blocks, so the cost is proportional to the number of queries times the number of vectors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from credit_signals.distributed.ranks import top_n_per_group
from credit_signals.functions.draws import SEED, keyed_uniform
from credit_signals.llm.arrays import concatenated_ranges
from credit_signals.llm.shards import probe_shards, stream_shards
from credit_signals.llm.storage import load_sharded, save_sharded
from credit_signals.sources.workspace import materialize

_SAMPLES_PER_PIVOT = 4
_QUERIES_PER_BLOCK = 1_024
_QUERIES_PER_TASK = 32_768
_SEGMENT_SCHEMA = "shard long, ids binary, vectors binary, file_sizes binary, members binary, positions binary"
_HEADER_SCHEMA = "pivots array<double>, shape array<long>, prefix long, n_segments long"


@dataclass(frozen=True)
class PermutationIndex:
    """An index of unit-length ``pivots`` and stored segments. Each vector is represented by ``prefix`` pivots."""

    pivots: np.ndarray
    prefix: int
    segments: DataFrame
    n_segments: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        n_pivots: int = 512,
        prefix: int = 48,
        segment_rows: int = 4_096,
    ) -> "PermutationIndex":
        """Index every valid row. The pivots are distinct vectors from a sample of at most ``4 * n_pivots`` rows.

        Rows with a null id are skipped, as are vectors that are null, zero, contain a null or non-finite component,
        or do not have the most common dimension. Duplicate rows are indexed separately.
        """
        valid_df = _filter_valid_vectors(df, id_col, vector_col)
        length_counts = valid_df.groupBy(size("vector").alias("length")).count()
        dimensions, n_rows = length_counts.orderBy(desc("count"), "length").first() or (
            0,
            0,
        )
        valid_df = valid_df.filter(size("vector") == dimensions)
        pivots = (
            _choose_pivots(valid_df, n_rows, n_pivots) if n_rows else np.empty((0, 0))
        )
        prefix = min(prefix, len(pivots))
        n_segments = max(1, math.ceil(n_rows / segment_rows))

        def build_segment(
            shard: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            sorted_batch = pa.concat_batches(list(batches)).sort_by("id")
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, **_Segment.store(sorted_batch, pivots, prefix)}]
            )

        sharded_df = valid_df.withColumn("shard", pmod(xxhash64("id"), n_segments))
        return cls(
            pivots,
            prefix,
            materialize(stream_shards(sharded_df, build_segment, _SEGMENT_SCHEMA)),
            n_segments,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PermutationIndex":
        """Load a saved index from the directory ``path``."""
        segments, header = load_sharded(spark, path)
        return cls(
            np.reshape(header["pivots"], header["shape"]),
            header["prefix"],
            segments,
            header["n_segments"],
        )

    def save(self, path: str) -> None:
        """Save the index to a new directory so that other applications can reuse it."""
        header = (self.pivots.ravel(), self.pivots.shape, self.prefix, self.n_segments)
        save_sharded(path, self.segments, header, _HEADER_SCHEMA)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        rerank_share: float = 0.2,
        min_rerank: int = 128,
    ) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, the id and exact cosine ``score``.

        In each segment, the top ``rerank_share`` of vectors by footrule distance, and at least ``min_rerank``, are
        reranked exactly; a share of 1 gives an exact search. Rows with the query's own id are excluded, and ties are
        broken by the smaller id. Queries that ``build`` would skip return no rows, and queries with the same id
        share one result list.
        """
        pivots, prefix = self.pivots, self.prefix
        valid_df = _filter_valid_vectors(queries, id_col, vector_col).filter(
            size("vector") == pivots.shape[1]
        )

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _QUERIES_PER_BLOCK):
                    yield pa.RecordBatch.from_pylist(
                        [
                            _build_query_block(
                                batch.slice(start, _QUERIES_PER_BLOCK), pivots, prefix
                            )
                        ]
                    )

        def load_segment(
            stored_rows: list[dict],
        ) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
            segments = [
                _Segment(row, prefix, rerank_share, max(min_rerank, k))
                for row in stored_rows
            ]
            return lambda blocks: _search_blocks(segments, blocks, k)

        block_schema = "n_queries long, ids binary, vectors binary, orders binary"
        blocks_df = materialize(
            valid_df.distinct().mapInArrow(split_into_blocks, block_schema)
        )
        n_queries = blocks_df.agg(F.sum("n_queries")).first()[0] or 0
        candidates_df = probe_shards(
            self.segments,
            blocks_df.withColumn(
                "shard", explode(sequence(lit(0), lit(self.n_segments - 1)))
            ),
            load_segment,
            "query_id long, id long, score double",
            salt=col("ids"),
            replicas=max(1, math.ceil(n_queries / _QUERIES_PER_TASK)),
        )
        top_k_df = top_n_per_group(
            candidates_df, [desc("score"), "id"], k, group=["query_id"]
        )
        return top_k_df.select(
            "query_id", col("position").alias("rank"), col("id").alias(id_col), "score"
        )


def recall(approx_df: DataFrame, exact_df: DataFrame, id_col: str = "vec_id") -> float:
    """Return the fraction of exact neighbours that the approximate search found, or 1 if there are none."""
    expected_df = materialize(exact_df.select("query_id", id_col))
    return 1 - expected_df.join(
        approx_df, ["query_id", id_col], "left_anti"
    ).count() / max(expected_df.count(), 1)


class _Segment:
    """One segment's vectors, sorted by id, and their concatenated posting lists (inverted files)."""

    @staticmethod
    def store(
        batch: pa.RecordBatch, pivots: np.ndarray, prefix: int
    ) -> dict[str, bytes]:
        vectors = _to_matrix(batch["vector"])
        pivot_ids = _nearest_pivots(vectors, pivots, prefix).ravel()
        members, positions = np.divmod(np.argsort(pivot_ids, kind="stable"), prefix)
        return {
            "ids": batch["id"].to_numpy().tobytes(),
            "vectors": vectors.tobytes(),
            "file_sizes": np.bincount(pivot_ids, minlength=len(pivots))
            .astype(np.int64)
            .tobytes(),
            "members": members.astype(np.min_scalar_type(len(vectors))).tobytes(),
            "positions": positions.astype(np.min_scalar_type(prefix)).tobytes(),
        }

    def __init__(
        self, serialized: dict, prefix: int, rerank_share: float, min_rerank: int
    ) -> None:
        self.prefix = prefix
        self.ids = np.frombuffer(serialized["ids"], np.int64)
        self.vectors = np.frombuffer(serialized["vectors"], np.float64).reshape(
            len(self.ids), -1
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.file_sizes = np.frombuffer(serialized["file_sizes"], np.int64)
        self.file_starts = np.cumsum(self.file_sizes) - self.file_sizes
        self.members = np.frombuffer(
            serialized["members"], np.min_scalar_type(len(self.ids))
        )
        self.positions = np.frombuffer(
            serialized["positions"], np.min_scalar_type(prefix)
        )
        self.n_reranked = max(min_rerank, math.ceil(rerank_share * len(self.ids)))

    def footrule(self, pivot_order: np.ndarray) -> np.ndarray:
        """Return each vector's Spearman footrule distance to ``pivot_order``.

        Pivots missing from a prefix are ranked just after it. Prefixes with no common pivot have the maximum
        distance, ``prefix * (prefix + 1)``, and each matching posting reduces it.
        """
        sizes = self.file_sizes[pivot_order]
        postings = concatenated_ranges(self.file_starts[pivot_order], sizes)
        max_positions = np.maximum(
            self.positions[postings], np.repeat(np.arange(self.prefix), sizes)
        )
        reductions = np.bincount(
            self.members[postings], 2 * (self.prefix - max_positions), len(self.ids)
        )
        max_distance = self.prefix * (self.prefix + 1)
        return (max_distance - reductions).astype(np.min_scalar_type(max_distance))

    def nearest(
        self, query_id: int, vector: np.ndarray, pivot_order: np.ndarray, k: int
    ) -> list[tuple[int, int, float]]:
        ranked = np.argsort(self.footrule(pivot_order), kind="stable")
        candidates = np.sort(ranked[self.ids[ranked] != query_id][: self.n_reranked])
        # Unlike a matrix product, a row-wise sum gives identical vectors exactly equal scores.
        scores = (self.vectors[candidates] * vector).sum(axis=1) / (
            self.norms[candidates] * math.hypot(*vector)
        )
        top_k = np.argsort(-scores, kind="stable")[:k]
        return [
            (query_id, *hit)
            for hit in zip(self.ids[candidates[top_k]].tolist(), scores[top_k].tolist())
        ]


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    return vectors_df.filter(
        col("id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )


def _choose_pivots(valid_df: DataFrame, n_rows: int, n_pivots: int) -> np.ndarray:
    sample_size = _SAMPLES_PER_PIVOT * n_pivots
    random_df = valid_df.withColumn("draw", keyed_uniform("pivot", SEED, "id"))
    # The filter only reduces the input to the sort. With few distinct ids it can drop every row, hence the fallback.
    sample = (
        random_df.filter(col("draw") < 2 * sample_size / n_rows)
        .orderBy("draw", "vector")
        .take(sample_size)
    )
    vectors = np.array(
        [
            row["vector"]
            for row in sample or random_df.orderBy("draw", "vector").take(sample_size)
        ],
        float,
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    _, first_indices = np.unique(unit_vectors, axis=0, return_index=True)
    return unit_vectors[np.sort(first_indices)[:n_pivots]]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix].astype(
        np.int32
    )


def _build_query_block(batch: pa.RecordBatch, pivots: np.ndarray, prefix: int) -> dict:
    vectors = _to_matrix(batch["vector"])
    return {
        "n_queries": batch.num_rows,
        "ids": batch["id"].to_numpy().tobytes(),
        "vectors": vectors.tobytes(),
        "orders": _nearest_pivots(vectors, pivots, prefix).tobytes(),
    }


def _search_blocks(
    segments: list[_Segment], blocks: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    hits = []
    for block in blocks.to_pylist():
        ids = np.frombuffer(block["ids"], np.int64).tolist()
        vectors = np.frombuffer(block["vectors"], np.float64).reshape(len(ids), -1)
        pivot_orders = np.frombuffer(block["orders"], np.int32).reshape(len(ids), -1)
        for query in zip(ids, vectors, pivot_orders):
            hits += [hit for segment in segments for hit in segment.nearest(*query, k)]
    fields = {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
    return pa.RecordBatch.from_struct_array(pa.array(hits, pa.struct(fields)))
