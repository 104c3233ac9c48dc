"""Near-duplicate detection with 64-bit SimHash fingerprints, finding every pair within a Hamming radius.

Distinct fingerprints are split into tiles, each with a single popcount. Two tiles are compared exhaustively using XOR
and popcount, unless their popcounts differ by more than the radius, in which case no pair can match.

That alone would be quadratic in the corpus size, so tiles are built within hash buckets of bounded size, called
regions. Fingerprints within radius ``r`` match exactly in at least one of ``r + 1`` bit blocks. Each fingerprint is
assigned to one region per block by hashing those bits, so every matching pair shares at least one region. A skewed
region is simply split into more tiles.
"""

import math
from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from credit_signals.distributed.skew import hash_repartition
from credit_signals.llm.components import connected_components
from credit_signals.llm.joins import join_lookup_table, semi_join_ids
from credit_signals.llm.measures import compute_text_metric
from credit_signals.llm.text import null_to_empty
from credit_signals.sources.workspace import materialize

HASH_SEED = 42

_BITS = 64
_SHINGLES_PER_CHUNK = np.iinfo(np.uint16).max
# A stack groups a region's fingerprints that have the same popcount. Its id is region * _STACKS_PER_REGION + popcount.
_STACKS_PER_REGION = 2 * _BITS


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    region_rows: int = 16_384,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row: the id, ``fingerprint`` (a signed 64-bit integer) and ``component_id``, the smallest
    id in its group. Texts that are null or have no words get fingerprint 0 and are linked like any other. Rows with
    a null id can still link other rows; a group of only such rows has a null ``component_id``. Duplicate rows get the
    same result. ``region_rows`` and ``tile_rows`` only affect performance.
    """
    fingerprints_df = compute_fingerprints(docs, shingle_words, id_col, text_col)
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    components_df = connected_components(
        find_fingerprint_pairs(distinct_df, radius, region_rows, tile_rows)
    )
    joined_df = distinct_df.join(
        components_df, col("fingerprint") == col("node"), "left"
    )
    roots_df = materialize(
        joined_df.select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids_df = join_lookup_table(
        roots_df,
        roots_df.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    groups_df = join_lookup_table(
        fingerprints_df,
        component_ids_df.select("fingerprint", "component_id"),
        "fingerprint",
    )
    return groups_df.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` group, with all its columns.

    Rows with a null id are dropped. If several rows share a group's smallest id, the first in text order is kept.
    """
    groups_df = find_near_duplicates(docs, shingle_words, radius, id_col, text_col)
    is_canonical = bool_or(col(id_col) == col("component_id"))
    canonical_ids = materialize(
        groups_df.groupBy(id_col)
        .agg(is_canonical.alias("leads"), count("*").alias("n_rows"))
        .filter("leads")
    )
    unique_id_docs = semi_join_ids(docs, canonical_ids.filter("n_rows = 1"), id_col)
    if canonical_ids.filter("n_rows > 1").isEmpty():
        return unique_id_docs
    first_row = min_by(struct("*"), null_to_empty(text_col)).alias("first")
    duplicate_id_docs = semi_join_ids(docs, canonical_ids.filter("n_rows > 1"), id_col)
    return unique_id_docs.union(
        duplicate_id_docs.groupBy(id_col).agg(first_row).select("first.*")
    )


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``id`` and ``fingerprint``: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle counts, and a text
    shorter than ``shingle_words`` is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return compute_text_metric(
        docs,
        lambda utf8: _compute_simhash(utf8, shingle_words),
        "fingerprint",
        id_col,
        text_col,
    )


def find_fingerprint_pairs(
    distinct_df: DataFrame, radius: int, region_rows: int, tile_rows: int
) -> DataFrame:
    """Return each fingerprint pair ``(a, b)`` within Hamming distance ``radius`` exactly once.

    ``distinct_df`` must be a materialized table of distinct ``fingerprint`` values.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"radius must be from 0 to {_BITS - 1}")
    block_masks = _block_masks(radius + 1)
    tiles_df = _build_tiles(distinct_df, block_masks, region_rows, tile_rows)
    right_df = tiles_df.toDF("other_stack", "other_tile", "others")
    left_df = tiles_df.withColumn(
        "other_stack", explode(sequence("stack", col("stack") + radius))
    )
    tile_pairs_df = left_df.join(right_df, "other_stack").filter(
        "stack < other_stack OR tile <= other_tile"
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_pair in batch.to_struct_array():
                yield _compare_tiles(tile_pair, block_masks, radius)

    return hash_repartition(
        tile_pairs_df, "stack", "tile", "other_stack", "other_tile"
    ).mapInArrow(compare_tile_pairs, "a long, b long")


def _compute_simhash(utf8: bytes, shingle_words: int) -> int:
    words = utf8.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _block_masks(n_blocks: int) -> np.ndarray:
    boundaries = [_BITS * block // n_blocks for block in range(n_blocks + 1)]
    return np.array(
        [2**end - 2**start for start, end in pairwise(boundaries)], np.uint64
    )


def _build_tiles(
    distinct_df: DataFrame, block_masks: np.ndarray, region_rows: int, tile_rows: int
) -> DataFrame:
    """Collect the ``members`` of each ``stack`` and ``tile``. A region id modulo the block count is its block index."""
    n_regions = max(1, math.ceil(distinct_df.count() / region_rows))
    fingerprint = col("fingerprint")
    region_ids = [
        pmod(xxhash64(fingerprint.bitwiseAND(mask)), n_regions) * len(block_masks)
        + block
        for block, mask in enumerate(block_masks.view(np.int64).tolist())
    ]
    stack_ids = array(
        *[
            region_id * _STACKS_PER_REGION + bit_count(fingerprint)
            for region_id in region_ids
        ]
    )
    exploded_df = distinct_df.select(fingerprint, explode(stack_ids).alias("stack"))
    tile_counts = exploded_df.groupBy("stack").agg(
        ceil(count("*") / tile_rows).alias("n_tiles")
    )
    tile_id = pmod(xxhash64(fingerprint), col("n_tiles"))
    grouped_by_tile = join_lookup_table(exploded_df, tile_counts, "stack").groupBy(
        "stack", tile_id.alias("tile")
    )
    return materialize(grouped_by_tile.agg(collect_list(fingerprint).alias("members")))


def _compare_tiles(
    tile_pair: pa.StructScalar, block_masks: np.ndarray, radius: int
) -> pa.RecordBatch:
    left, right = (
        tile_pair[side].values.to_numpy().view(np.uint64)
        for side in ("members", "others")
    )
    left_idx, right_idx = np.divmod(
        np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius), len(right)
    )
    a, b = left[left_idx], right[right_idx]
    # A pair can share several regions. To avoid duplicates, emit it only from the region of its first matching block.
    current_block = tile_pair["stack"].as_py() // _STACKS_PER_REGION % len(block_masks)
    should_emit = (((a ^ b)[:, None] & block_masks) == 0).argmax(
        axis=1
    ) == current_block
    if (tile_pair["stack"], tile_pair["tile"]) == (
        tile_pair["other_stack"],
        tile_pair["other_tile"],
    ):
        should_emit &= left_idx < right_idx
    return pa.record_batch(
        {"a": a[should_emit].view(np.int64), "b": b[should_emit].view(np.int64)}
    )
