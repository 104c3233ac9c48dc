"""Perplexity-based quality filtering, using a language model of trusted text and per-language cutoffs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exp,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from credit_signals.functions.columns import is_true
from credit_signals.functions.draws import SEED, keyed_uniform
from credit_signals.llm.joins import join_lookup_table, semi_join_ids
from credit_signals.llm.kneser_ney import TrigramModel
from credit_signals.llm.text import null_to_empty
from credit_signals.sources.workspace import materialize

# Quantiles are computed from a histogram of all scores, rounded up to log-scale bins that are 1% wide.
_GRID_STEP_RATIO = 1.01
_SHORT_TEXT_WORDS = 128


def classify_quality(
    docs: DataFrame,
    trusted_df: DataFrame,
    quantile: float = 0.99,
    margin: float = 1.5,
    word_noise: float = 7.0,
    held_out_share: float = 0.2,
    baseline_repeat_rate: float = 0.04,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    seed: int = SEED,
    model: TrigramModel | None = None,
) -> DataFrame:
    """Flag each document as kept or rejected, using a Kneser-Ney model of the documents listed in ``trusted_df``.

    One rare word can inflate a short text's perplexity, so texts are classified by a lower bound,
    ``perplexity_floor``. It reduces the log perplexity by a tolerance of ``word_noise`` nats (about twice the standard
    deviation of a word's surprisal) divided by the square root of the text length. Below 128 words, the tolerance is
    lowered to what the ``quantile`` of held-out texts needs in the same length bucket (1, 2-3, 4-7 words and so on)
    or a longer one. A bucket with no held-out texts keeps the full tolerance.

    Perplexity is biased low on training data, so ``held_out_share`` of the trusted documents are held out to calibrate
    the cutoffs. A language's ``cutoff`` is ``margin`` times the larger of two quantiles: the ``quantile`` of its
    held-out lower bounds at full tolerance, and the median perplexity of all its documents outside the training set.
    The median protects languages with little or no trusted text. Duplicates count once in both. If a ``model``
    pretrained on other text is given, training is skipped and all trusted documents are treated as held out.

    Consecutive repeats of a frequent word also get low perplexity. A second score, ``repeat_floor``, catches them: the
    fraction of words that repeat the previous word, minus two standard errors. Its ``repeat_cutoff`` is computed in
    the same way, with scores clipped to a minimum of ``baseline_repeat_rate``.

    Returns one row per input row with a non-null id: the id, the language, ``role`` (``trained``, ``held_out`` or
    null), ``n_words``, ``perplexity``, both lower bounds, both cutoffs and ``kept``. Texts that are null or have no
    words are rejected. Null and empty languages are treated as the same language. Rows with the same id are scored
    as one text, and rows with a null id are dropped. With no trusted text, all words get the same score and every
    text with at least one word is kept.
    """
    if baseline_repeat_rate <= 0:
        raise ValueError("usual_repeats must be above 0")
    is_held_out = keyed_uniform("held-out", seed, "id") < (
        1.0 if model else held_out_share
    )
    roles_df = trusted_df.select(col(id_col).alias("id")).distinct()
    roles_df = roles_df.withColumn(
        "role", when(is_held_out, "held_out").otherwise("trained")
    )
    corpus_df = docs.select(
        col(id_col).alias("id"),
        col(text_col).alias("text"),
        col(lang_col).alias("lang"),
    )
    model = model or TrigramModel.train(
        semi_join_ids(corpus_df, roles_df.filter("role = 'trained'"), "id")
    )
    scored_df = (
        corpus_df.drop("text")
        .join(model.perplexities(corpus_df, "id"), "id")
        .join(roles_df, "id", "left")
    )
    scored_df = _with_lower_bounds(materialize(scored_df), word_noise).withColumn(
        "language", null_to_empty("lang")
    )
    with_cutoffs_df = join_lookup_table(
        scored_df,
        _compute_cutoffs(scored_df, quantile, margin, baseline_repeat_rate),
        "language",
    )
    exceeds_cutoff = (col("perplexity_floor") > col("cutoff")) | (
        col("repeat_floor") > col("repeat_cutoff")
    )
    is_kept = (col("n_words") > 0) & ~is_true(exceeds_cutoff)
    return _with_calibrated_lower_bounds(with_cutoffs_df, quantile, margin).select(
        col("id").alias(id_col),
        col("lang").alias(lang_col),
        "role",
        "n_words",
        "perplexity",
        "perplexity_floor",
        "cutoff",
        "repeat_floor",
        "repeat_cutoff",
        is_kept.alias("kept"),
    )


def _with_lower_bounds(scored_df: DataFrame, word_noise: float) -> DataFrame:
    length = col("n_words") + 1
    # The square root of a count has a standard error of about 0.5.
    repeats_lower_bound = greatest(sqrt("n_repeats") - 1, lit(0.0)) ** 2
    perplexity_floor = col("perplexity") * exp(-word_noise / sqrt(length))
    return scored_df.withColumns(
        {
            "perplexity_floor": perplexity_floor,
            "repeat_floor": repeats_lower_bound / length,
        }
    )


def _with_calibrated_lower_bounds(
    with_cutoffs_df: DataFrame, quantile: float, margin: float
) -> DataFrame:
    """Tighten the ``perplexity_floor`` of short texts by calibrating against held-out texts of similar length.

    Short trusted texts are scarce, so all languages are pooled, each normalised by its cutoff without the margin.
    """
    length_bucket = when(
        col("n_words").between(1, _SHORT_TEXT_WORDS - 1), F.length(F.bin("n_words"))
    )
    bucketed_df = with_cutoffs_df.withColumn("band", length_bucket)
    held_out_df = bucketed_df.filter(
        (col("role") == "held_out") & col("band").isNotNull()
    )
    step = ceil(
        log(_GRID_STEP_RATIO, col("perplexity") * margin / col("cutoff"))
    ).alias("step")
    histogram = (
        held_out_df.select("language", "perplexity", "band", step)
        .distinct()
        .groupBy("band", "step")
        .count()
    )
    window = Window.partitionBy("band")
    reaches_quantile = F.sum("count").over(window.orderBy("step")) >= quantile * F.sum(
        "count"
    ).over(window)
    steps_by_bucket = dict(
        histogram.withColumn("step", when(reaches_quantile, col("step")))
        .groupBy("band")
        .min("step")
        .collect()
    )
    lower_bound = col("perplexity_floor")
    for bucket in steps_by_bucket:
        tolerance = _GRID_STEP_RATIO ** max(
            0, *(steps for other, steps in steps_by_bucket.items() if other >= bucket)
        )
        lower_bound = greatest(
            lower_bound, when(col("band") == bucket, col("perplexity") / tolerance)
        )
    return bucketed_df.withColumn("perplexity_floor", lower_bound)


def _compute_cutoffs(
    scored_df: DataFrame, quantile: float, margin: float, baseline_repeat_rate: float
) -> DataFrame:
    """Compute ``cutoff`` and ``repeat_cutoff`` per language; null if all its texts were trained on or have no words."""

    def build_sample(
        cutoff_col: str,
        sample_name: str,
        probability: float,
        in_sample: Column,
        value: Column,
    ) -> Column:
        sample_value = when(in_sample & (col("n_words") > 0), value)
        fields = {
            "of": cutoff_col,
            "sample": sample_name,
            "share": float(probability),
            "value": sample_value,
        }
        return struct(
            *[
                lit(field_value).alias(field_name)
                for field_name, field_value in fields.items()
            ]
        )

    def aggregate_cutoff(cutoff_col: str) -> Column:
        cutoff_step = when(col("of") == cutoff_col, col("step"))
        steps = [
            F.min(when(col("sample") == sample_name, cutoff_step))
            for sample_name in ("held_out", "unseen")
        ]
        return (margin * F.pow(lit(_GRID_STEP_RATIO), greatest(*steps))).alias(
            cutoff_col
        )

    is_held_out = col("role") == "held_out"
    is_unseen = ~col("role").eqNullSafe("trained")
    repeat_rate = greatest("repeat_floor", lit(baseline_repeat_rate))
    samples = array(
        build_sample(
            "cutoff", "held_out", quantile, is_held_out, col("perplexity_floor")
        ),
        build_sample("cutoff", "unseen", 0.5, is_unseen, col("perplexity")),
        build_sample("repeat_cutoff", "held_out", quantile, is_held_out, repeat_rate),
        build_sample("repeat_cutoff", "unseen", 0.5, is_unseen, repeat_rate),
    )
    # Duplicate texts have equal perplexity, so use it as the deduplication key.
    values_df = scored_df.select("language", "perplexity", inline(samples)).distinct()
    step = ceil(log(_GRID_STEP_RATIO, "value")).alias("step")
    histogram = values_df.groupBy("language", "of", "sample", "share", step).agg(
        count("value").alias("n")
    )
    window = Window.partitionBy("language", "of", "sample")
    reaches_quantile = F.sum("n").over(window.orderBy("step")) >= col("share") * F.sum(
        "n"
    ).over(window)
    steps_df = histogram.select(
        "language", "of", "sample", when(reaches_quantile, col("step")).alias("step")
    )
    return steps_df.groupBy("language").agg(
        aggregate_cutoff("cutoff"), aggregate_cutoff("repeat_cutoff")
    )
