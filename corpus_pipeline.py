"""Turn raw documents into training batches: filter, remove boilerplate and near duplicates, mix, and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
documents with the input schema. ``sf_dir`` holds the auxiliary tables described in ``credit_signals.llm.queries``.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from credit_signals.llm import queries
from credit_signals.llm.joins import semi_join_ids, anti_join_ids
from credit_signals.llm.line_dedup import drop_common_lines
from credit_signals.llm.mixing import mix_documents
from credit_signals.llm.packing import plan_batches
from credit_signals.llm.quality import classify_quality
from credit_signals.llm.simhash import drop_near_duplicates
from credit_signals.llm.tokenizer import Tokenizer, token_lengths
from credit_signals.sources.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the perplexity classifier, including those with no words.

    Rows with a null id are not classified and are retained.
    """
    quality_df = classify_quality(docs, queries.trusted_ids(spark, sf_dir))
    return anti_join_ids(docs, quality_df.filter(~col("kept")), "doc_id")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``. No document is dropped."""
    cleaned_df = drop_common_lines(
        docs, queries.COMMON_LINE_MIN_DOCS, with_counts=False
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. All texts with no words form a single group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target word shares by topic, language and source. Rows must have an id."""
    docs_with_topics = queries.with_topics(spark, docs, sf_dir)
    mixed_df = mix_documents(
        docs_with_topics,
        queries.MIX_TARGETS,
        tokens="n_words",
        least_share=queries.MIX_MIN_SHARE,
    )
    return semi_join_ids(docs, mixed_df.filter("selected"), "doc_id")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to each document's sequences. Empty texts produce no sequences."""
    return plan_batches(token_lengths(docs, Tokenizer(spark)))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
