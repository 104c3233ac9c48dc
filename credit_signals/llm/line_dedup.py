"""Boilerplate removal by line-level deduplication across documents.

Texts are split on line feeds. Lines are compared by a normalized key: the line with leading and trailing ASCII
whitespace stripped and ASCII letters lowercased. Lines with an empty key are always kept. Only key hashes are counted
and stored; the texts are shuffled once, to join them with the positions of the lines to drop.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    base64,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from credit_signals.llm.joins import join_lookup_table
from credit_signals.llm.line_runs import LineCountStore
from credit_signals.llm.text import lower_ascii, null_to_empty, strip_ascii
from credit_signals.sources.workspace import materialize, create_work_folder


def drop_common_lines(
    docs: DataFrame,
    min_docs: int = 10,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines whose normalized key occurs in at least ``min_docs`` documents.

    The corpus is added to a new ``LineCountStore`` in ``batches`` parts, which bounds the size of each shuffle and
    does not affect the result. Returns all input rows and columns, with common lines removed from the text.
    ``with_counts`` adds ``n_lines`` (before dropping) and ``n_dropped``, overwriting any columns with those names.

    Null or empty text counts as one empty line and is left unchanged. If all lines are dropped, the text becomes
    empty. A line repeated within a document counts once. Each row is a document, even if its id is null or duplicated.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    spark = docs.sparkSession
    store = LineCountStore(spark, create_work_folder(spark, "line-runs"), min_docs)
    hashed_df = _hash_lines(docs, id_col, text_col)
    for batch_id in range(batches):
        store.add(
            batch_id,
            _explode_distinct_hashes(
                hashed_df.filter(pmod(xxhash64("doc"), batches) == batch_id)
            ),
        )
    return _remove_lines(docs, hashed_df, store.common(), id_col, text_col, with_counts)


def drop_common_lines_incremental(
    docs: DataFrame,
    store: LineCountStore,
    batch_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``docs`` to a persistent ``store`` as batch ``batch_id`` and remove the lines that are common so far.

    The output schema matches ``drop_common_lines``. Replaying a batch does not double-count its lines.
    """
    hashed_df = _hash_lines(docs, id_col, text_col)
    store.add(batch_id, _explode_distinct_hashes(hashed_df))
    return _remove_lines(
        docs, hashed_df, store.common(), id_col, text_col, with_counts=True
    )


def _split_lines(text_col: str) -> Column:
    return split(null_to_empty(text_col), "\n")


def _document_key(id_col: str, text_col: str) -> Column:
    """Build a join key that distinguishes rows with duplicate or null ids, unless their texts are also equal."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def _key_hash(key: Column) -> Column:
    """Return the first 96 bits of the key's SHA-256 as Base64, or null for an empty key."""
    return when(key != "", base64(unhex(substring(sha2(key, 256), 1, 24))))


def _hash_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    keys = transform(
        _split_lines(text_col), lambda line: lower_ascii(strip_ascii(line))
    )
    hashes = transform(keys, _key_hash)
    return materialize(
        docs.select(
            _document_key(id_col, text_col).alias("doc"), hashes.alias("hashes")
        )
    )


def _explode_distinct_hashes(hashed_df: DataFrame) -> DataFrame:
    return hashed_df.select(
        explode(array_distinct("hashes")).alias("line_hash")
    ).dropna()


def _remove_lines(
    docs: DataFrame,
    hashed_df: DataFrame,
    common_df: DataFrame,
    id_col: str,
    text_col: str,
    with_counts: bool,
) -> DataFrame:
    key_col, dropped_col, lines_col = (
        f"{name}_{uuid4().hex}" for name in ("doc", "dropped", "lines")
    )
    exploded_df = hashed_df.select(
        col("doc").alias(key_col), posexplode("hashes").alias("position", "line_hash")
    )
    dropped_df = (
        join_lookup_table(exploded_df, common_df, "line_hash")
        .groupBy(key_col)
        .agg(collect_set("position").alias(dropped_col))
    )
    # Use a shuffle hash join to avoid sorting the texts.
    joined_df = docs.join(
        dropped_df.hint("shuffle_hash"),
        _document_key(id_col, text_col) == col(key_col),
        "left",
    )
    kept_positions = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    cleaned_text = array_join(
        transform(kept_positions, lambda position: col(lines_col)[position]), "\n"
    )
    output_cols = {
        text_col: when(col(dropped_col).isNotNull(), cleaned_text).otherwise(
            col(text_col)
        )
    }
    if with_counts:
        output_cols["n_lines"] = size(lines_col).cast("long")
        output_cols["n_dropped"] = coalesce(array_size(dropped_col), lit(0)).cast(
            "long"
        )
    return (
        joined_df.withColumn(lines_col, _split_lines(text_col))
        .withColumns(output_cols)
        .drop(key_col, dropped_col, lines_col)
    )
