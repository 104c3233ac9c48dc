"""Length-bucketed batching of documents to minimize padding during training.

Sequences are grouped into length buckets and padded to their bucket's boundary. The boundaries that minimize total
padding are found by dynamic programming over the histogram of sequence lengths. Within each bucket, sequences are
randomly ordered and split into batches with as many rows as the token budget allows.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from credit_signals.distributed.running import running_totals
from credit_signals.functions.columns import nested_literal
from credit_signals.functions.draws import SEED
from credit_signals.llm.tokenizer import Tokenizer
from credit_signals.sources.workspace import materialize


def plan_batches(
    lengths_df: DataFrame,
    n_buckets: int = 16,
    max_length: int = 8_192,
    token_budget: int = 65_536,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    seed: int = SEED,
) -> DataFrame:
    """Assign all document tokens to batches of at most ``token_budget`` tokens, including padding.

    Documents longer than ``max_length`` are split into multiple sequences, so the length histogram has at most that
    many rows. Returns one row per sequence: the id, ``piece``, ``first_token``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``slot``. All indices are 0-based. Only a bucket's last batch may be partial.

    A document with a null, negative or zero length yields one row with 0 tokens and no bucket or batch. Every input
    row is packed, even if its id is null or duplicated.
    """
    if not 0 < max_length <= token_budget:
        raise ValueError("max_length must be positive and within the token budget")
    length = greatest(col(length_col).cast("long"), lit(0))
    doc_lengths_df = materialize(
        lengths_df.select(col(id_col).alias("id"), length.alias("length"))
    )
    start_offsets = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(max_length)
    )
    chunks_df = doc_lengths_df.select(
        "id", "length", posexplode(start_offsets).alias("piece", "first_token")
    )
    chunks_df = chunks_df.withColumn(
        "n_tokens", least(col("length") - col("first_token"), lit(max_length))
    )
    sequences_df = chunks_df.filter(col("n_tokens") > 0)

    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    layout = _bucket_layout(histogram, n_buckets, token_budget)
    buckets = nested_literal(
        layout, "array<struct<boundary: long, batch_rows: long, first_batch: long>>"
    )
    smaller_buckets = F.filter(
        buckets, lambda bucket: bucket["boundary"] < col("n_tokens")
    )
    bucketed_df = sequences_df.withColumns(
        {"bucket": size(smaller_buckets), "rows": lit(1)}
    )
    random_order = [xxhash64(lit(seed), "id", "piece"), "id", "piece", "n_tokens"]
    bucket_spec = buckets[col("bucket")]
    row_index = col("running_rows") - 1
    assigned_df = running_totals(
        bucketed_df, ["bucket"], random_order, ["rows"]
    ).withColumns(
        {
            "padded_length": bucket_spec["boundary"],
            "batch_id": bucket_spec["first_batch"]
            + call_function("div", row_index, bucket_spec["batch_rows"]),
            "slot": (row_index % bucket_spec["batch_rows"]).cast("int"),
        }
    )
    return assigned_df.unionByName(
        chunks_df.filter(col("n_tokens") == 0), allowMissingColumns=True
    ).select(
        col("id").alias(id_col),
        "piece",
        "first_token",
        "n_tokens",
        "bucket",
        "padded_length",
        "batch_id",
        "slot",
    )


def build_padded_batches(
    plan_df: DataFrame,
    docs: DataFrame,
    tokenizer: Tokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build one row per planned batch, with ``batch_id``, ``ids``, ``lengths`` and the ``input_ids`` matrix.

    Sequences are padded with the tokenizer's first unused token id. Documents are joined on id, so ids must be unique
    and non-null.
    """
    assignment = struct("batch_id", "slot", "first_token", "n_tokens", "padded_length")
    assignments_df = (
        plan_df.dropna(subset="batch_id")
        .groupBy(id_col)
        .agg(collect_list(assignment).alias("places"))
    )
    texts_df = docs.select(id_col, col(text_col).alias("text")).join(
        assignments_df, id_col
    )
    encoded_df = texts_df.select(
        col(id_col).alias("id"), "places", tokenizer.encode("text").alias("tokens")
    )
    token_ids = F.slice(
        "tokens", (col("first_token") + 1).cast("int"), col("n_tokens").cast("int")
    )
    padding = array_repeat(
        lit(tokenizer.first_free_id),
        (col("padded_length") - col("n_tokens")).cast("int"),
    )
    row = struct("slot", "id", "n_tokens", concat(token_ids, padding).alias("tokens"))
    sequences_df = encoded_df.select("id", "tokens", inline("places")).select(
        "batch_id", row.alias("row")
    )
    batches_df = sequences_df.groupBy("batch_id").agg(
        sort_array(collect_list("row")).alias("rows")
    )
    return batches_df.selectExpr(
        "batch_id",
        "rows.id AS ids",
        "rows.n_tokens AS lengths",
        "rows.tokens AS input_ids",
    )


def optimal_bucket_boundaries(
    histogram: Mapping[int, int], n_buckets: int
) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket boundaries that minimize total padding."""
    if n_buckets < 1:
        raise ValueError("there must be at least one bucket")
    lengths = sorted(histogram)
    if len(lengths) <= n_buckets:
        return lengths
    cum_counts = list(accumulate(histogram[length] for length in lengths))
    cost = [length * count for length, count in zip(lengths, cum_counts)]
    backpointer_layers = []
    for _ in range(n_buckets - 1):
        cost, backpointers = _add_bucket(lengths, cum_counts, cost)
        backpointer_layers.append(backpointers)
    end_indices = [len(lengths) - 1]
    for backpointers in reversed(backpointer_layers):
        end_indices.append(backpointers[end_indices[-1]])
    return sorted({lengths[end] for end in end_indices})


def _add_bucket(
    lengths: list[int], cum_counts: list[int], cost: list[int]
) -> tuple[list[int], list[int]]:
    """Return the minimum padded token count up to each length with one more bucket, and the backpointers.

    A backpointer is the index where the second-to-last bucket ends. Ending it at ``i`` costs
    ``cost[i] + lengths[j] * (cum_counts[j] - cum_counts[i])``, which is linear in ``lengths[j]``. Slopes decrease and
    lengths increase, so the lower envelope of these lines gives all minima in linear time (convex hull trick).
    """

    def evaluate_line(i: int, length: int) -> int:
        return cost[i] - length * cum_counts[i]

    def is_dominated(left: int, middle: int, right: int) -> bool:
        delta_cost = cost[middle] - cost[left]
        delta_count = cum_counts[middle] - cum_counts[left]
        return (cost[right] - cost[left]) * delta_count <= delta_cost * (
            cum_counts[right] - cum_counts[left]
        )

    envelope: deque[int] = deque()
    min_cost, backpointers = [], []
    for j, length in enumerate(lengths):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], j):
            envelope.pop()
        envelope.append(j)
        while len(envelope) > 1 and evaluate_line(envelope[1], length) < evaluate_line(
            envelope[0], length
        ):
            envelope.popleft()
        min_cost.append(evaluate_line(envelope[0], length) + length * cum_counts[j])
        backpointers.append(envelope[0])
    return min_cost, backpointers


def _bucket_layout(
    histogram: Mapping[int, int], n_buckets: int, token_budget: int
) -> list[dict]:
    boundaries = optimal_bucket_boundaries(histogram, n_buckets)
    bucket_sizes = [0] * len(boundaries)
    for length, count in histogram.items():
        bucket_sizes[bisect_left(boundaries, length)] += count
    layout, first_batch = [], 0
    for boundary, bucket_size in zip(boundaries, bucket_sizes):
        batch_rows = token_budget // boundary
        layout.append(
            {"boundary": boundary, "batch_rows": batch_rows, "first_batch": first_batch}
        )
        first_batch += -(-bucket_size // batch_rows)
    return layout
