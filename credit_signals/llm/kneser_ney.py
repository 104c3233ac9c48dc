"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) with distributed n-gram counts.

Counts are sharded by context, so one shard holds everything needed to score a trigram: the trigrams with context
``(u, v)`` and the bigrams with context ``v``. Scoring routes each document's trigrams to their shards and sums the
partial scores. Unigram counts are sharded by word together with the vocabulary, and each trigram carries the count of
its last word. Neither is collected or broadcast, so the vocabulary size is unbounded.

Trigrams and their partial scores are shuffled as compressed bundles, one per text block and shard. One row per trigram
would take several times the size of the corpus.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from credit_signals.llm.arrays import (
    pack_columns,
    run_starts,
    group_indices_by_label,
    sum_by_key,
    unpack_columns,
)
from credit_signals.llm.measures import limit_arrow_batch_size
from credit_signals.llm.shards import probe_shards, stream_shards
from credit_signals.llm.storage import load_sharded, save_sharded
from credit_signals.llm.text import null_to_empty
from credit_signals.llm.vocabulary import (
    END,
    FIRST_WORD,
    UNKNOWN,
    build_vocabulary,
    encode_blocks,
    extract_trigrams,
    build_word_shards,
)
from credit_signals.session import overridden
from credit_signals.sources.workspace import materialize, materialized

# Every step materializes its output, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Log probabilities are summed as fixed-point integers in this unit, so scores do not depend on summation order.
_COST_UNIT = 2.0**-24
_TEXT_BYTES_PER_TASK = 64 * 2**20
_MERGE_ENTRIES = 2**20
_TRIGRAMS_PER_CHUNK = 2**14
_BUNDLE_SCHEMA = "shard long, bundle binary"
_SCORE_COLUMNS = ("id", "cost", "n_trigrams", "n_ends", "n_repeats")
_HEADER_SCHEMA = (
    "frequencies array<array<long>>, shard_words long, n_word_shards long, n_unknown_words long, "
    "discounts array<array<double>>, total long, of_unknown long, of_end long, uniform double"
)


@dataclass(frozen=True)
class _UnigramTotals:
    """The total unigram count, the ``UNKNOWN`` and ``END`` counts, and the uniform probability added to each token."""

    total: int
    of_unknown: int
    of_end: int
    uniform: float

    def probabilities(
        self, token_ids: np.ndarray, counts: np.ndarray, discounts: np.ndarray
    ) -> np.ndarray:
        counts = np.select(
            [token_ids == UNKNOWN, token_ids == END],
            [self.of_unknown, self.of_end],
            counts,
        )
        return (counts - discounts[np.minimum(counts, 3)]) / max(
            self.total, 1
        ) + self.uniform


@dataclass(frozen=True)
class TrigramModel:
    """Materialized count shards for all three n-gram orders, with their shard layout and per-order discounts."""

    counts: DataFrame
    layout: "_Layout"
    n_word_shards: int
    n_unknown_words: int
    discounts: dict[int, np.ndarray]
    unigram_totals: _UnigramTotals

    @classmethod
    def train(
        cls, docs: DataFrame, text_col: str = "text", shard_words: int = 2**19
    ) -> "TrigramModel":
        """Train on the trigrams of all rows, with about ``shard_words`` per shard. Null text is treated as empty.

        Singleton and unseen words form one unknown-word class, whose probability is split equally among its members.
        """
        spark = docs.sparkSession
        texts = docs.select(
            lit(0).cast("long").alias("id"), null_to_empty(text_col).alias("text")
        )
        with overridden(spark, _SHUFFLE_CLEANUP_CONF), limit_arrow_batch_size(spark):
            vocab, n_word_shards, frequencies, n_unknown_words, text_bytes = (
                build_vocabulary(texts)
            )
            layout = _Layout(frequencies, shard_words)
            vocab_shards = build_word_shards(
                vocab.withColumn("unigram", lit(0)), n_word_shards
            )
            trigrams = _count_trigrams(
                encode_blocks(texts, vocab_shards, n_word_shards, text_bytes), layout
            )
            bigrams = _count_continuations(trigrams, layout)
            unigram_counts = _count_unigram_continuations(bigrams)
            unigrams = materialize(
                build_word_shards(vocab.join(unigram_counts, "number"), n_word_shards)
            )
        shard_range = sequence(
            floor(col("shard") / layout.n_shards), col("shard") % layout.n_shards
        )
        counts = (
            trigrams.select("shard", lit(3).alias("order"), "bundle")
            .union(bigrams.select(explode(shard_range), lit(2), "bundle"))
            .union(unigrams.select("shard", lit(1), "bundle"))
        )
        unigram_discounts, totals = _summarise_unigrams(
            unigram_counts, layout.n_numbers
        )
        discounts = {
            1: unigram_discounts,
            2: _compute_discounts(bigrams),
            3: _compute_discounts(trigrams),
        }
        return cls(counts, layout, n_word_shards, n_unknown_words, discounts, totals)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrigramModel":
        """Load a saved model from the directory ``path``."""
        counts, header = load_sharded(spark, path)
        if "frequencies" not in header:
            raise ValueError(
                f"the model in {path} has no sharded vocabulary; train it again"
            )
        (
            frequencies,
            shard_words,
            n_word_shards,
            n_unknown_words,
            discounts_by_order,
            *totals,
        ) = header
        layout = _Layout(frequencies, shard_words)
        discounts = dict(enumerate(np.array(discounts_by_order), 1))
        return cls(
            counts,
            layout,
            n_word_shards,
            n_unknown_words,
            discounts,
            _UnigramTotals(*totals),
        )

    @property
    def n_shards(self) -> int:
        """The number of shards that hold the trigrams and bigrams."""
        return self.layout.n_shards

    def save(self, path: str) -> None:
        """Save the model to a new directory so that it persists beyond the Spark application."""
        sizes = (
            self.layout.frequencies.tolist(),
            self.layout.shard_words,
            self.n_word_shards,
            self.n_unknown_words,
        )
        discounts = [self.discounts[order].tolist() for order in (1, 2, 3)]
        save_sharded(
            path,
            self.counts,
            (*sizes, discounts, *astuple(self.unigram_totals)),
            _HEADER_SCHEMA,
        )

    def perplexities(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        waves: int = 3,
    ) -> DataFrame:
        """Return ``n_words`` and the ``perplexity`` of the full text for each ID, including the end-of-text token.

        ``n_repeats`` counts in-vocabulary words that are identical to the preceding word.
        Documents are split into ``waves`` sequential passes to reduce peak scratch space.
        Null text is treated as empty. Rows that share an ID are scored together, and rows with a null ID are dropped.
        """
        texts = docs.select(
            col(id_col).cast("long").alias("id"), null_to_empty(text_col).alias("text")
        ).dropna()
        text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
        replicas = math.ceil(text_bytes / waves / self.n_shards / _TEXT_BYTES_PER_TASK)
        wave = pmod(xxhash64("id"), waves)
        unigrams = self.counts.where(col("order") == 1)
        wave_scores = []
        with overridden(
            docs.sparkSession, _SHUFFLE_CLEANUP_CONF
        ), limit_arrow_batch_size(docs.sparkSession):
            for wave_id in range(waves):
                blocks = encode_blocks(
                    texts.where(wave == wave_id),
                    unigrams,
                    self.n_word_shards,
                    text_bytes // waves,
                )
                with materialized(blocks) as materialized_blocks:
                    wave_scores.append(
                        materialize(self._costs(materialized_blocks, replicas))
                    )
        perplexity = exp(col("cost") * _COST_UNIT / col("n_trigrams"))
        n_words = col("n_trigrams") - col("n_ends")
        return reduce(DataFrame.union, wave_scores).select(
            col("id").alias(id_col),
            n_words.alias("n_words"),
            perplexity.alias("perplexity"),
            "n_repeats",
        )

    def _costs(self, blocks: DataFrame, replicas: int) -> DataFrame:
        layout = self.layout
        discounts = self.discounts
        totals = self.unigram_totals
        unknown_class_size = self.n_unknown_words + 1

        def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, u, v, w, unigrams in extract_trigrams(batches):
                bundles = _pack_bundles(
                    layout.shard_of_trigram(u, v), ids, u, v, w, unigrams
                )
                yield bundles.append_column(
                    "block", pa.repeat(ids[0], bundles.num_rows)
                )
            pa.default_memory_pool().release_unused()

        def load_shard(parts: list[dict]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
            def build_level(order: int) -> _NgramLevel:
                *ngrams, counts = _merge_counts(
                    (part["bundle"] for part in parts if part["order"] == order), order
                )
                return _NgramLevel(ngrams, counts, discounts[order], layout.n_numbers)

            bigram_level = build_level(2)
            trigram_level = build_level(3)

            def compute_probs(keys: np.ndarray) -> np.ndarray:
                u, v, w, unigrams = keys.T
                bigram_probs = bigram_level.interpolate(
                    [v, w], totals.probabilities(w, unigrams, discounts[1])
                )
                return trigram_level.interpolate([v, u, w], bigram_probs) / np.where(
                    w == UNKNOWN, unknown_class_size, 1
                )

            return lambda batch: pa.record_batch(
                {
                    "shard": batch["block"],
                    "bundle": list(
                        _score_bundles(batch["bundle"].to_pylist(), compute_probs)
                    ),
                }
            )

        probes = blocks.mapInArrow(build_probes, f"{_BUNDLE_SCHEMA}, block long")
        context_shards = self.counts.where(col("order") > 1)
        scores = probe_shards(
            context_shards, probes, load_shard, _BUNDLE_SCHEMA, col("block"), replicas
        )
        block_scores = stream_shards(
            scores,
            _sum_partial_scores,
            ", ".join(f"{name} long" for name in _SCORE_COLUMNS),
        )
        return block_scores.groupBy("id").agg(
            *[F.sum(name).alias(name) for name in _SCORE_COLUMNS[1:]]
        )


def estimate_discounts(count_of_counts: list[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+, given the number of n-grams with counts 1, 2, 3 and 4.

    Falls back to half the count when there is too little data for a valid estimate.
    """
    discounts = np.arange(4) / 2
    if all(count_of_counts):
        ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        for count in (1, 2, 3):
            if (
                estimate := count
                - (count + 1)
                * ratio
                * count_of_counts[count]
                / count_of_counts[count - 1]
            ) > 0:
                discounts[count] = estimate
    return discounts


class _Layout:
    """Range partitioning of n-gram counts. Each word ``v`` owns a key range whose length is its frequency.

    A trigram is placed within the range of its ``v`` by hashing ``u``, which spreads a frequent word over many shards.
    The bigrams with context ``v``, bounded by the vocabulary size, are replicated to every shard its range overlaps.
    """

    def __init__(self, frequencies: list[tuple[int, int]], shard_words: int) -> None:
        self.frequencies = np.array(frequencies, np.int64)
        counts, sizes = self.frequencies.T
        self.lengths = np.maximum(counts, 1)
        self.first_numbers = np.cumsum(sizes) - sizes
        self.starts = np.cumsum(self.lengths * sizes) - self.lengths * sizes
        self.shard_words = shard_words
        self.n_numbers = int(sizes.sum())
        self.n_shards = math.ceil(self.lengths @ sizes / shard_words)

    def shard_of_trigram(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        starts, lengths = self._stretches(v)
        # Fibonacci hashing: multiples of the golden ratio spread consecutive token IDs evenly over [0, 1).
        offsets = np.modf(u * (math.sqrt(5) - 1) / 2)[0] * lengths
        return (starts + offsets.astype(np.int64)) // self.shard_words

    def span_of_bigram(self, v: np.ndarray) -> np.ndarray:
        """Return the shard range for the bigrams with each context ``v``, encoded as ``first * n_shards + last``."""
        starts, lengths = self._stretches(v)
        return (
            starts // self.shard_words * self.n_shards
            + (starts + lengths - 1) // self.shard_words
        )

    def _stretches(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = np.searchsorted(self.first_numbers, v, side="right") - 1
        lengths = self.lengths[buckets]
        return (
            self.starts[buckets] + (v - self.first_numbers[buckets]) * lengths,
            lengths,
        )


class _NgramLevel:
    """Discounted n-gram probabilities and per-context backoff weights for one order within one shard.

    The n-grams form a trie with one hash index per depth, so each key holds only a parent node and one token ID.
    """

    def __init__(
        self,
        ngrams: list[np.ndarray],
        counts: np.ndarray,
        discounts: np.ndarray,
        vocab_size: int,
    ) -> None:
        self.n_numbers = vocab_size
        self.indexes = []
        nodes = 0
        for token_ids in ngrams:
            contexts = nodes
            nodes, keys = pd.factorize(contexts * vocab_size + token_ids)
            self.indexes.append(pd.Index(keys))
        ngram_discounts = discounts[np.minimum(counts, 3)]
        totals = np.bincount(contexts, counts)
        # Lookup misses return index -1, which selects the default value appended to each array.
        self.shares = np.append((counts - ngram_discounts) / totals[contexts], 0.0)
        self.left_over = np.append(np.bincount(contexts, ngram_discounts) / totals, 1.0)

    def interpolate(
        self, ngrams: list[np.ndarray], lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Interpolate this order's probabilities with ``lower_order_probs``. Unseen contexts back off entirely."""
        nodes = 0
        for index, token_ids in zip(self.indexes, ngrams):
            contexts = nodes
            nodes = index.get_indexer(contexts * self.n_numbers + token_ids)
        return self.shares[nodes] + self.left_over[contexts] * lower_order_probs


def _count_trigrams(blocks: DataFrame, layout: _Layout) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, u, v, w, _ in extract_trigrams(batches):
            v, u, w, counts = _sum_by_ngram(v, u, w, np.ones_like(w))
            yield _pack_bundles(layout.shard_of_trigram(u, v), v, u, w, counts)

    return _sum_counts(blocks.mapInArrow(count_partition, _BUNDLE_SCHEMA), 3)


def _count_continuations(trigrams: DataFrame, layout: _Layout) -> DataFrame:
    """Compute each bigram's continuation count: the number of distinct words that precede it."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for v, _, w in _unpack_ngrams(batches, 3):
            v, w, counts = _sum_by_ngram(v, w, np.ones_like(w))
            yield _pack_bundles(layout.span_of_bigram(v), v, w, counts)

    return _sum_counts(trigrams.mapInArrow(count_partition, _BUNDLE_SCHEMA), 2)


def _count_unigram_continuations(bigrams: DataFrame) -> DataFrame:
    """Count the distinct bigrams ending in each token ID (``number``), as its ``unigram`` continuation count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, w in _unpack_ngrams(batches, 2):
            yield pa.record_batch(
                list(np.unique(w, return_counts=True)), names=["number", "n"]
            )

    partial_counts = bigrams.mapInArrow(count_partition, "number long, n long")
    return materialize(
        partial_counts.groupBy("number").agg(F.sum("n").alias("unigram"))
    )


def _summarise_unigrams(
    counts: DataFrame, vocab_size: int
) -> tuple[np.ndarray, _UnigramTotals]:
    """Compute the discounts and totals of the unigram level, which is interpolated with a uniform distribution."""
    n = col("unigram")
    special_sums = [
        F.sum(when(col("number") == token_id, n)) for token_id in (UNKNOWN, END)
    ]
    stats = counts.agg(
        F.count("*"),
        F.sum(n),
        *special_sums,
        *[count_if(n == count) for count in (1, 2, 3, 4)],
    ).first()
    n_seen, total, unknown_count, end_count, *count_of_counts = (
        value or 0 for value in stats
    )
    discounts = estimate_discounts(count_of_counts)
    backoff_weight = (
        discounts[1:]
        @ [*count_of_counts[:2], n_seen - sum(count_of_counts[:2])]
        / total
        if total
        else 1.0
    )
    # Exclude the start-of-text token, which is never predicted.
    return discounts, _UnigramTotals(
        total, unknown_count, end_count, float(backoff_weight) / (vocab_size - 1)
    )


def _sum_counts(bundles: DataFrame, order: int) -> DataFrame:
    def merge_shard(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        *ngrams, counts = _merge_counts(
            (bundle.as_py() for batch in batches for bundle in batch["bundle"]), order
        )
        yield pa.record_batch(
            {
                "shard": [shard],
                "bundle": [pack_columns(*ngrams, counts)],
                "tallies": [_count_of_counts(counts)],
            }
        )

    return materialize(
        stream_shards(bundles, merge_shard, f"{_BUNDLE_SCHEMA}, tallies array<long>")
    )


def _compute_discounts(count_shards: DataFrame) -> np.ndarray:
    return estimate_discounts(
        list(
            count_shards.agg(
                *[F.sum(col("tallies")[index]) for index in range(4)]
            ).first()
        )
    )


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == count).sum()) for count in (1, 2, 3, 4)]


def _pack_bundles(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    packed = {
        shard: pack_columns(*(column[indices] for column in columns))
        for shard, indices in group_indices_by_label(shards)
    }
    return pa.record_batch({"shard": list(packed), "bundle": list(packed.values())})


def _unpack_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[list[np.ndarray]]:
    return (
        unpack_columns(bundle.as_py(), order + 1)[:order]
        for batch in batches
        for bundle in batch["bundle"]
    )


def _sum_by_ngram(*columns: np.ndarray) -> list[np.ndarray]:
    """Group by all columns but the last, returning the sorted key columns followed by the sums of the last column."""
    order = np.lexsort(columns[-2::-1])
    *ngrams, counts = (column[order] for column in columns)
    starts = np.flatnonzero(
        np.any([np.diff(token_ids, prepend=-1) != 0 for token_ids in ngrams], axis=0)
    )
    return [
        *(token_ids[starts] for token_ids in ngrams),
        np.add.reduceat(counts, starts),
    ]


def _merge(
    tables: Iterator[list[np.ndarray]], n_columns: int, aggregate: Callable = sum_by_key
) -> list[np.ndarray]:
    """Apply ``aggregate`` incrementally to a stream of tables, using memory proportional to the distinct keys."""
    buffer = [[np.empty(0, np.int64)] * n_columns]
    n_pending = 0
    for table in tables:
        buffer.append(table)
        n_pending += len(table[0])
        if n_pending > _MERGE_ENTRIES:
            buffer = [aggregate(*map(np.concatenate, zip(*buffer)))]
            n_pending = 0
    return aggregate(*map(np.concatenate, zip(*buffer)))


def _merge_counts(bundles: Iterator[bytes], order: int) -> list[np.ndarray]:
    return _merge(
        (unpack_columns(bundle, order + 1) for bundle in bundles),
        order + 1,
        _sum_by_ngram,
    )


def _score_bundles(
    bundles: list[bytes], compute_probs: Callable[[np.ndarray], np.ndarray]
) -> Iterator[bytes]:
    """Yield the packed ``_SCORE_COLUMNS`` for each bundle, summed per document over the bundle's trigrams.

    Bundles get smaller as the shard count grows, so they are scored in chunks. Chunks are sized by trigram count
    rather than compressed size, because the trigrams of duplicate documents compress to almost nothing.
    """
    chunk, n_trigrams = [], 0
    for bundle in bundles:
        chunk.append(unpack_columns(bundle, 5))
        n_trigrams += len(chunk[-1][0])
        if n_trigrams >= _TRIGRAMS_PER_CHUNK:
            yield from _score_chunk(chunk, compute_probs)
            chunk, n_trigrams = [], 0
    if chunk:
        yield from _score_chunk(chunk, compute_probs)


def _score_chunk(
    chunk: list[list[np.ndarray]], compute_probs: Callable[[np.ndarray], np.ndarray]
) -> list[bytes]:
    offsets = np.cumsum([0, *(len(ids) for ids, *_ in chunk)])
    probes = np.hstack(chunk)
    ids, _, v, w, _ = probes
    costs = np.rint(-np.log(compute_probs(probes[1:].T)) / _COST_UNIT).astype(np.int64)
    starts = np.union1d(run_starts(ids), offsets[:-1])
    metrics = (costs, np.ones_like(costs), w == END, (w == v) & (w >= FIRST_WORD))
    columns = np.stack(
        [
            ids[starts],
            *(np.add.reduceat(values, starts, dtype=np.int64) for values in metrics),
        ]
    )
    return [
        pack_columns(*columns[:, start:end])
        for start, end in pairwise(np.searchsorted(starts, offsets))
    ]


def _sum_partial_scores(
    _: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the partial scores from all shards for one block of documents."""
    n_columns = len(_SCORE_COLUMNS)
    partial_scores = (
        unpack_columns(bundle.as_py(), n_columns)
        for batch in batches
        for bundle in batch["bundle"]
    )
    yield pa.record_batch(_merge(partial_scores, n_columns), names=_SCORE_COLUMNS)
