"""Tests for the sharded Kneser-Ney model (against a reference) and the quality classifier (on held-out labels)."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from credit_signals.llm import queries
from credit_signals.llm.arrays import pack_columns, unpack_columns
from credit_signals.llm.kneser_ney import (
    TrigramModel,
    _score_bundles,
    estimate_discounts,
)
from credit_signals.llm.quality import classify_quality
from tests.llm.conftest import generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows


class ReferenceKneserNey:
    """In-memory reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        word_counts = Counter(word for text in texts for word in text.encode().split())
        self.known = {word for word, count in word_counts.items() if count >= 2}
        self.class_size = len(word_counts) - len(self.known) + 1
        ngram_counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            counts_of_counts = Counter(ngram_counts.values())
            self.discounts[order] = estimate_discounts(
                [counts_of_counts[count] for count in (1, 2, 3, 4)]
            )
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def trigrams(self, text):
        words = [
            "<s>",
            "<s>",
            *(
                word if word in self.known else "<unk>"
                for word in text.encode().split()
            ),
            "</s>",
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        if not (followers := self.followers.get(ngram[:-1])):
            return self.probability(ngram[1:])
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        backoff_mass = discounts[np.minimum(list(followers.values()), 3)].sum()
        return (
            count
            - discounts[min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / sum(followers.values())

    def repeats(self, text):
        return sum(
            word == prev_word and word in self.known
            for _, prev_word, word in self.trigrams(text)
        )

    def perplexity(self, text):
        ngrams = Counter(self.trigrams(text))
        probs = {
            ngram: self.probability(ngram)
            / (self.class_size if ngram[-1] == "<unk>" else 1)
            for ngram in ngrams
        }
        return math.exp(
            -sum(count * math.log(probs[ngram]) for ngram, count in ngrams.items())
            / ngrams.total()
        )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0, 0.5, 1.4, 2.0])
    assert estimate_discounts([5, 0, 0, 0]) == pytest.approx([0, 0.5, 1.0, 1.5])


@given(
    st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2), min_size=1),
    st.sampled_from([1, 300]),
)
def test_pack_and_unpack_columns_round_trip(pairs, n_copies):
    columns = np.array(pairs * n_copies, np.int64).T
    assert np.array_equal(unpack_columns(pack_columns(*columns), 2), columns)


def test_batched_bundle_scoring_matches_individual_scoring():
    rng, batch_sizes = np.random.default_rng(8), []

    def fake_probabilities(keys):
        batch_sizes.append(len(keys))
        return 1 / (2 + (keys % 1_000).sum(axis=1))

    sizes = [1, 1, 40_000, *[3] * 500, 40_000, 2]
    bundles = [
        pack_columns(np.arange(size) // 7, *rng.integers(2**62, size=(4, size)))
        for size in sizes
    ]
    batched_scores = list(_score_bundles(bundles, fake_probabilities))
    assert 1 < len(batch_sizes) < 5
    assert batched_scores == [
        next(_score_bundles([bundle], fake_probabilities)) for bundle in bundles
    ]


def test_batch_size_is_bounded_for_bundles_of_duplicate_rows():
    def fake_probabilities(keys):
        assert len(keys) < 50_000
        return np.full(len(keys), 0.5)

    bundle = pack_columns(np.zeros(10_000, np.int64), *np.full((4, 10_000), 7))
    assert len(list(_score_bundles([bundle] * 200, fake_probabilities))) == 200


def test_sharded_perplexities_match_reference_model(table, odd_texts):
    train_texts = [
        generate_text(n, 60).replace("w1", "the w1") + f" rare{n % 45}"
        for n in range(60)
    ] + ["", "the the the"] * 3
    reference = ReferenceKneserNey(train_texts)
    for context in [("<s>", "<s>"), (b"the", b"w1"), (b"w5", "<unk>")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.known, "<unk>", "</s>"]
        ) == pytest.approx(1)

    model = TrigramModel.train(
        table("text string", [(text,) for text in train_texts]).repartition(3),
        shard_words=200,
    )
    rows = odd_texts + list(
        enumerate(
            [*train_texts[:9], *(generate_text(n, 30) for n in range(100, 120))], 100
        )
    )
    expected = [
        (
            doc_id,
            n_copies * len(text.encode().split()),
            reference.perplexity(text),
            n_copies * reference.repeats(text),
        )
        for (doc_id, text), n_copies in Counter(
            (doc_id, text or "") for doc_id, text in rows
        ).items()
        if doc_id is not None
    ]
    assert model.n_shards > 20
    assert_same_rows(
        model.perplexities(table("doc_id long, text string", rows), waves=2),
        expected,
        tolerance=1e-6,
    )


def test_vocabulary_includes_all_words_seen_twice_without_size_or_length_limit(
    spark, table
):
    n_texts, long_word = 2**21 // 1_000 + 1, "x" * 100
    text_expr = "array_join(transform(sequence(0, 999), n -> concat('w', id * 1000 + n)), ' ') AS text"
    unique_words_df = (
        spark.range(n_texts)
        .selectExpr(text_expr)
        .union(table("text string", [(long_word,)]))
    )
    model = TrigramModel.train(unique_words_df.union(unique_words_df))
    repeated_words_df = unique_words_df.selectExpr(
        "0L AS doc_id", "regexp_replace(text, '([^ ]+)', '$1 $1') AS text"
    )
    probe_df = table(
        "doc_id long, text string",
        [(1, "w2097001 w2097002 w2097003"), (2, "never never seen")],
    )
    scores = {
        row["doc_id"]: row
        for row in model.perplexities(
            repeated_words_df.union(probe_df), waves=1
        ).collect()
    }
    assert [scores[doc_id]["n_repeats"] for doc_id in range(3)] == [
        1_000 * n_texts + 1,
        0,
        0,
    ]
    assert scores[1]["perplexity"] < scores[2]["perplexity"] / 100


def test_keeps_high_quality_and_rejects_low_quality_held_out_documents(
    spark, larger_sample_dir
):
    docs_df, labels_df = (
        queries.read_table(spark, larger_sample_dir, name)
        for name in ("documents", "labels")
    )
    result_df = classify_quality(
        docs_df, queries.trusted_ids(spark, larger_sample_dir).where("doc_id % 3 > 0")
    )
    held_out_pdf = result_df.join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    ).toPandas()
    keep_rates = held_out_pdf.groupby("quality")["kept"].mean()
    assert keep_rates[1] > 0.99
    assert keep_rates[0] < 0.1


def test_applies_per_language_cutoffs_and_handles_edge_cases(table):
    rows = [(n, generate_text(n, 80), "en") for n in range(100)]
    rows += [
        (n, f"w{n} " + "ein ganz anderes wort " * 9, "de") for n in range(100, 110)
    ]
    rows += [(n, "### $$$ " * 30, "en") for n in range(110, 300)]
    rows += [
        (300, None, "en"),
        (301, " ", "xx"),
        (302, generate_text(302, 80), None),
        (None, "no id", "en"),
        rows[99],
    ]
    docs_df = with_conflicting_columns(
        table("doc_id long, text string, lang string", rows)
    )
    result_df = classify_quality(
        docs_df, table("doc_id long", [(n,) for n in [*range(60), 0, None, 999]])
    )
    expected = [(n, n < 110 or n == 302) for n, *_ in rows if n is not None]
    assert_same_rows(result_df.select("doc_id", "kept"), expected)


def test_rejects_low_perplexity_repetition_unless_typical_for_language(table):
    def repeat_words(text, n_copies):
        return " ".join(word for word in text.split() for _ in range(n_copies))

    # Synthetic languages: in "rr", high-quality text contains every word twice in a row.
    rows = [(n, generate_text(n, 80), "en") for n in range(100)]
    rows += [(n, repeat_words(generate_text(n, 40), 2), "rr") for n in range(100, 200)]
    rows += [
        (200, repeat_words(generate_text(200, 40), 2), "en"),
        (201, "w0 " * 80, "en"),
        (202, "w0 w0 w1", "en"),
    ]
    trusted_df = table("doc_id long", [(n,) for n in range(200) if n % 4])
    result_df = classify_quality(
        table("doc_id long, text string, lang string", rows), trusted_df
    )
    rejected_df = result_df.where("NOT kept").selectExpr(
        "doc_id", "perplexity_floor <= cutoff"
    )
    assert_same_rows(rejected_df, [(200, True), (201, True)])


def test_short_document_tolerance_is_limited_to_what_good_text_needs(table):
    # Synthetic low-quality text: a few in-vocabulary words in an order that the generated text avoids.
    rows = [
        (n, generate_text(n, 80) if n % 2 else "w1 w8 w57 w12 w85 w14", "en")
        for n in range(400)
    ]
    rows += [(400, "w0 w50 w20 w70", "en")]
    trusted_df = table("doc_id long", [(n,) for n in range(300)])
    result_df = classify_quality(
        table("doc_id long, text string, lang string", rows), trusted_df
    )
    assert_same_rows(result_df.where("NOT kept").select("doc_id"), [(400,)])


def test_keeps_all_non_empty_documents_when_trusted_set_is_empty(table):
    docs_df = table(
        "doc_id long, text string, lang string",
        [(1, "some words", "en"), (2, "#", "en"), (3, "", "en")],
    )
    result_df = classify_quality(docs_df, table("doc_id long", []))
    assert_same_rows(
        result_df.select("doc_id", "kept"), [(1, True), (2, True), (3, False)]
    )


def test_saved_model_classifies_new_documents(spark, table, tmp_path):
    train_texts = [generate_text(n, 80) for n in range(60)]
    TrigramModel.train(
        table("text string", [(text,) for text in train_texts]), shard_words=1_000
    ).save(str(tmp_path))
    new_rows = [(n, generate_text(n, 80), "en") for n in range(100, 130)] + [
        (130, "### $$$ " * 30, "en")
    ]
    docs_df = table("doc_id long, text string, lang string", new_rows)
    trusted_df = spark.range(100, 120).toDF("doc_id")
    result_df = classify_quality(
        docs_df, trusted_df, model=TrigramModel.load(spark, str(tmp_path))
    )
    reference = ReferenceKneserNey(train_texts)
    expected = [
        (n, "held_out" if n < 120 else None, reference.perplexity(text), n < 130)
        for n, text, _ in new_rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "role", "perplexity", "kept"),
        expected,
        tolerance=1e-6,
    )
