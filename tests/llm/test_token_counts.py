"""Tests for token lengths and the statistics derived from their histogram."""

import math
import os
from fractions import Fraction

import tokenizers

from credit_signals.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from credit_signals.llm.tokenizer import Tokenizer, token_lengths
from tests.llm.conftest import with_conflicting_columns
from tests.support.compare import assert_same_rows


def test_token_lengths_match_reference_tokenizer(spark, table, odd_texts):
    reference = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference.encode_special_tokens = True
    long_runs = ["a" + "\n" * 1_100_000 + " b  ", "ab" * 100_000]
    rows = odd_texts + list(
        enumerate(["It's 12  o'clock <|endoftext|>\n\n we'll go \n", *long_runs], 20)
    )
    expected = [
        (doc_id, len(reference.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    docs_df = with_conflicting_columns(table("doc_id long, text string", rows))
    assert_same_rows(token_lengths(docs_df, Tokenizer(spark)), expected)


def test_histogram_statistics_match_direct_computation(table, nothing_fits):
    raw_lengths = [None, 0, 2**40, *[7] * 40, *(n * n % 101 for n in range(57))]
    lengths = sorted(length or 0 for length in raw_lengths)
    histogram_df = length_histogram(
        with_conflicting_columns(
            table("n_tokens long", [(length,) for length in raw_lengths])
        )
    )

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(length):
        tail_lengths = [other for other in lengths if other >= length]
        quantile = sum(other <= length for other in lengths) / 100
        return (
            length,
            lengths.count(length),
            len(tail_lengths),
            sum(tail_lengths),
            quantile,
            count_retained(length),
            100,
            sum(lengths),
        )

    assert_same_rows(histogram_df, map(build_expected_row, set(lengths)))
    limits = [*range(103), 2**41]
    expected_totals = [
        (
            limit,
            sum(n > limit for n in lengths),
            count_retained(limit),
            sum(lengths) - count_retained(limit),
        )
        for limit in limits
    ]
    assert_same_rows(truncated_totals(histogram_df, limits), expected_totals)
    probabilities = [percent / 100 for percent in range(1, 101)]
    expected_quantiles = [
        (p, lengths[math.ceil(Fraction(str(p)) * 100) - 1]) for p in probabilities
    ]
    assert_same_rows(length_quantiles(histogram_df, probabilities), expected_quantiles)
