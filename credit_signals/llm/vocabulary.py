"""Build a corpus vocabulary and encode texts as trigrams of word IDs.

Texts are split on ASCII whitespace. Case and punctuation are preserved because they often signal low-quality text.
The vocabulary is a table of any size, sharded by each word's 64-bit hash. Each block of texts looks up only its
distinct words in the shards. Frequent words get small IDs, which compress well.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, row_number

from credit_signals.llm.arrays import (
    pack_columns,
    group_indices_by_label,
    unpack_columns,
)
from credit_signals.llm.shards import probe_shards, stream_shards
from credit_signals.sources.workspace import materialize, materialized

UNKNOWN, START, END, FIRST_WORD = range(4)

_SHARD_ENTRIES = 2**16
_TEXT_BYTES_PER_TASK = 16 * 2**20
# Rows with non-null ``texts`` hold the block payload. All other rows hold word lookup requests or responses.
_PART_SCHEMA = "shard long, bundle binary, texts binary"


class Vocabulary(NamedTuple):
    """A materialized table mapping each known word's hash (``word``) to its ID (``number``), with corpus statistics.

    ``frequencies`` is the run-length encoding of the word counts in ID order, as (count, run length) pairs. It stays
    small because the number of distinct counts is below the square root of twice the number of tokens.
    """

    words: DataFrame
    n_shards: int
    frequencies: list[tuple[int, int]]
    n_unknown_words: int
    text_bytes: int


def build_vocabulary(texts: DataFrame, min_count: int = 2) -> Vocabulary:
    """Assign IDs, starting at ``FIRST_WORD``, to words that occur at least ``min_count`` times in the ``text`` column.

    Rarer words map to ``UNKNOWN``, which lets a model learn where out-of-vocabulary words are likely.
    """
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word long, n long, bytes long"
    )
    with materialized(
        partial_counts.groupBy("word").agg(
            F.sum("n").alias("n"), F.sum("bytes").alias("bytes")
        )
    ) as word_counts:
        is_word, n = col("word").isNotNull(), col("n")
        count_stats = (
            word_counts.groupBy(is_word, n).agg(F.count("*"), F.sum("bytes")).collect()
        )
        n_texts, text_bytes = next(
            (
                (count, n_bytes)
                for is_word_row, count, _, n_bytes in count_stats
                if not is_word_row
            ),
            (0, 0),
        )
        histogram = sorted(
            (
                (count, n_words)
                for is_word_row, count, n_words, _ in count_stats
                if is_word_row
            ),
            reverse=True,
        )
        known_freqs = [
            (count, n_words) for count, n_words in histogram if count >= min_count
        ]
        n_shards = max(
            1, math.ceil(sum(n_words for _, n_words in known_freqs) / _SHARD_ENTRIES)
        )
        words = materialize(
            _rank_by_frequency(word_counts.where(is_word & (n >= min_count)), n_shards)
        )
    rare_freqs = histogram[len(known_freqs) :]
    special_freqs = [
        (sum(count * n_words for count, n_words in rare_freqs), 1),
        (n_texts, 2),
    ]
    return Vocabulary(
        words,
        n_shards,
        special_freqs + known_freqs,
        sum(n_words for _, n_words in rare_freqs),
        text_bytes,
    )


def build_word_shards(words: DataFrame, n_shards: int) -> DataFrame:
    """Pack the ``word``, ``number`` and ``unigram`` count columns into one binary ``bundle`` per ``shard``."""

    def pack_shard(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        entries = pa.Table.from_batches(batches)
        bundle = pack_columns(
            *(entries[name].to_numpy() for name in ("word", "number", "unigram"))
        )
        yield pa.record_batch({"shard": [shard], "bundle": [bundle]})

    return stream_shards(
        words.withColumn("shard", pmod("word", n_shards)),
        pack_shard,
        "shard long, bundle binary",
    )


def encode_blocks(
    texts: DataFrame, shards: DataFrame, n_shards: int, text_bytes: int
) -> DataFrame:
    """Encode ``id`` and ``text`` rows as compressed blocks for ``extract_trigrams``, looking up words in ``shards``."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, block in enumerate(batches):
            hashes, token_indices, lengths = _tokenize_and_hash(block["text"])
            text_metadata = pack_columns(block["id"].to_numpy(), lengths)
            # Hash the content into the block ID so responses from different task attempts cannot be mixed up.
            seed = TaskContext.get().partitionId() << 32 | batch_index
            block_id = (
                xxhash.xxh3_64_intdigest(text_metadata + hashes.tobytes(), seed) >> 1
            )
            parts = [
                (
                    block_id % n_shards,
                    pack_columns(token_indices),
                    text_metadata,
                    block_id,
                )
            ]
            parts += [
                (shard, pack_columns(indices, hashes[indices]), None, block_id)
                for shard, indices in group_indices_by_label(hashes % n_shards)
            ]
            yield pa.record_batch(
                list(map(pa.array, zip(*parts))),
                names=["shard", "bundle", "texts", "block"],
            )
        pa.default_memory_pool().release_unused()

    requests = texts.mapInArrow(build_requests, f"{_PART_SCHEMA}, block long")
    n_replicas = max(1, math.ceil(text_bytes / n_shards / _TEXT_BYTES_PER_TASK))
    responses = probe_shards(
        shards, requests, _load_shard_lookup, _PART_SCHEMA, col("block"), n_replicas
    )
    return stream_shards(
        responses, _assemble_block, "texts binary, places binary, words binary"
    )


def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield each encoded block's trigrams: one ending at each word, plus one at each text's ``END`` token.

    The columns are the text id, the word IDs ``u``, ``v`` and ``w``, and the unigram count of ``w`` if it is known.
    """
    for block in (block for batch in batches for block in batch.to_pylist()):
        text_ids, lengths = unpack_columns(block["texts"], 2)
        (token_indices,) = unpack_columns(block["places"], 1)
        word_ids, unigram_counts = unpack_columns(block["words"], 2)
        end_offsets = np.cumsum(lengths)
        w = np.insert(word_ids[token_indices], end_offsets, END)
        v = np.roll(w, 1)
        is_first = v == END
        v[is_first] = START
        u = np.roll(v, 1)
        u[is_first] = START
        yield [
            np.repeat(text_ids, lengths + 1),
            u,
            v,
            w,
            np.insert(unigram_counts[token_indices], end_offsets, 0),
        ]


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each token's index into those hashes, and each text's token count."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().cast(pa.binary())
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    lengths = np.bincount(
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    return hashes.view(np.int64), encoded.indices.to_numpy(), lengths


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's word counts, plus a sentinel row with a null ``word`` holding its text and byte counts."""
    for block in batches:
        hashes, token_indices, _ = _tokenize_and_hash(block["text"])
        yield pa.record_batch(
            {
                "word": hashes,
                "n": np.bincount(token_indices),
                "bytes": np.zeros_like(hashes),
            }
        )
        yield pa.record_batch(
            {
                "word": pa.nulls(1, pa.int64()),
                "n": [block.num_rows],
                "bytes": [block.nbytes],
            }
        )
    pa.default_memory_pool().release_unused()


def _rank_by_frequency(word_counts: DataFrame, n_shards: int) -> DataFrame:
    """Assign word IDs by descending count ``n``. No task sorts more than one shard's worth of words."""
    words = word_counts.withColumn("shard", pmod("word", n_shards))
    group_size = col("count")
    groups = words.groupBy("n", "shard").count()
    n_more_frequent = F.sum(group_size).over(Window.orderBy(desc("n"))) - group_size
    count_offsets = (
        groups.groupBy("n")
        .agg(F.sum(group_size).alias("count"))
        .select("n", n_more_frequent.alias("more_frequent"))
    )
    group_offset = (
        col("more_frequent")
        + F.sum(group_size).over(Window.partitionBy("n").orderBy("shard"))
        - group_size
    )
    offsets = groups.join(count_offsets, "n").select(
        "n", "shard", group_offset.alias("before")
    )
    local_rank = row_number().over(Window.partitionBy("n", "shard").orderBy("word")) - 1
    return words.join(offsets, ["n", "shard"]).select(
        "word", (col("before") + local_rank + FIRST_WORD).alias("number")
    )


def _load_shard_lookup(parts: list[dict]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    # ``get_indexer`` returns -1 for missing words, which selects the ``UNKNOWN`` entry appended at the end.
    entries = np.hstack(
        [*(unpack_columns(part["bundle"], 3) for part in parts), [[0], [UNKNOWN], [0]]]
    )
    hash_index = pd.Index(entries[0, :-1])

    def look_up_words(bundle: bytes) -> bytes:
        indices, hashes = unpack_columns(bundle, 2)
        return pack_columns(indices, *entries[1:, hash_index.get_indexer(hashes)])

    def handle_requests(requests: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(requests["bundle"].to_pylist(), requests["texts"])
        bundles = [
            bundle if texts.is_valid else look_up_words(bundle)
            for bundle, texts in rows
        ]
        return pa.record_batch(
            {"shard": requests["block"], "bundle": bundles, "texts": requests["texts"]}
        )

    return handle_requests


def _assemble_block(
    _: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge one block's payload with its word lookup responses from all shards."""
    parts = [part for batch in batches for part in batch.to_pylist()]
    (block,) = (part for part in parts if part["texts"])
    responses = [
        unpack_columns(part["bundle"], 3) for part in parts if not part["texts"]
    ]
    entries = np.hstack([np.empty((3, 0), np.int64), *responses])
    if entries.shape[1] != unpack_columns(block["bundle"], 1)[0].max(initial=-1) + 1:
        raise RuntimeError(
            "the order of the texts changed between two attempts at a task; store them first"
        )
    words = pack_columns(*entries[1:, np.argsort(entries[0])])
    yield pa.record_batch(
        {"texts": [block["texts"]], "places": [block["bundle"]], "words": [words]}
    )
