"""Queries that run each corpus operator with production settings on a directory of ``<name>.parquet`` tables.

``documents`` has doc_id, text, lang and source. ``labels`` has a ``quality`` and a ``toxic`` flag for some documents.
``pages`` has page_id and url, and ``embeddings`` has vec_id, embedding and a topic cluster ``label``. Both page_id
and vec_id join to doc_id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from credit_signals.llm.exact_dedup import find_exact_duplicates
from credit_signals.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES
from credit_signals.llm.licenses import scan_licenses
from credit_signals.llm.line_dedup import drop_common_lines
from credit_signals.llm.mixing import TemperatureTarget, mix_documents
from credit_signals.llm.packing import plan_batches
from credit_signals.llm.permutation_index import PermutationIndex
from credit_signals.llm.quality import classify_quality
from credit_signals.llm.simhash import find_near_duplicates
from credit_signals.llm.text import null_to_empty, word_count
from credit_signals.llm.token_counts import length_histogram
from credit_signals.llm.tokenizer import Tokenizer, token_lengths
from credit_signals.llm.url_filter import filter_urls
from credit_signals.llm.urls import UrlRule
from credit_signals.sources.layers import read_layer

COMMON_LINE_MIN_DOCS = 10
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
MIX_TARGETS = {
    "topic": TemperatureTarget(0.5),
    "lang": TemperatureTarget(0.7),
    "source": TemperatureTarget(0.5),
}
# Minimum fraction of tokens that the mix retains, however small any source, language or topic is.
MIX_MIN_SHARE = 0.5
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, boilerplate line count and the SHA-256 digest of the remaining text."""
    cleaned_df = drop_common_lines(
        read_table(spark, data_dir, "documents"), COMMON_LINE_MIN_DOCS
    )
    return cleaned_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the corpus, returning each document's calibrated sampling probability and whether it is sampled."""
    metadata_df = with_topics(spark, read_table(spark, data_dir, "documents"), data_dir)
    return mix_documents(
        metadata_df, MIX_TARGETS, tokens="n_words", least_share=MIX_MIN_SHARE
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical document: the one with the largest id among those with the same text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other vectors by cosine similarity for every vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's rate of low-quality or toxic pages."""
    page_labels = read_table(spark, data_dir, "labels").select(
        col("doc_id").alias("page_id"), _is_low_quality_or_toxic().alias("bad")
    )
    return filter_urls(read_table(spark, data_dir, "pages"), page_labels, URL_RULES)


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to every sequence of every document."""
    return plan_batches(
        token_lengths(read_table(spark, data_dir, "documents"), Tokenizer(spark))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, highest match score, and first and last base phrase positions."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_matches = F.filter(
        matches, lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(
        read_table(spark, data_dir, "documents"), (*BASE_PHRASES, *LICENSE_NOTICES)
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, its language's cutoff and its ``kept`` flag."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), trusted_ids(spark, data_dir)
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token length's document count, quantile, and total tokens when used as the context limit."""
    return length_histogram(
        token_lengths(read_table(spark, data_dir, "documents"), Tokenizer(spark))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return read_layer(spark, f"{data_dir}/{name}.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as both high quality and non-toxic."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_low_quality_or_toxic())
        .select("doc_id")
    )


def with_topics(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's id, source, language, ``n_words`` and ``topic`` (null if it has no embedding)."""
    embeddings = read_table(spark, data_dir, "embeddings")
    topics = embeddings.groupBy(col("vec_id").alias("doc_id")).agg(
        F.min("label").alias("topic")
    )
    return docs.select(
        "doc_id", "source", "lang", word_count("text").alias("n_words")
    ).join(topics, "doc_id", "left")


def _is_low_quality_or_toxic() -> Column:
    return (col("quality") == 0) | (col("toxic") == 1)
