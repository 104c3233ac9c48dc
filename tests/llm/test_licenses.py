"""Tests for license notice detection."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from credit_signals.llm import queries
from credit_signals.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from credit_signals.llm.licenses import scan_licenses
from tests.llm.conftest import generate_text, read_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import get_physical_plan

TEXT_SCHEMA = "doc_id long, text string"


def reference_license_matches(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(template.label, template.text.split()) for template in BASE_PHRASES]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for label, phrase in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    first_pos, last_pos = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        doc_id,
        len(words),
        len(matches),
        first_pos,
        last_pos,
        ",".join(sorted({label for _, label in matches})),
    )


def test_base_phrase_positions_match_brute_force(
    spark, sample_dir, odd_texts, tmp_path
):
    rng = random.Random(7)
    fragments = [
        "cc",
        "BY",
        "cc-by",
        "General\nPublic",
        "license",
        "All_rights",
        "reserved.",
        "écc",
        "by\u00a0",
        "x",
    ]
    rows = (
        odd_texts
        + read_rows(sample_dir, "documents", "doc_id", "text")
        + [(-1, "cc by " * 20_000)]
    )
    rows += [(-n, " ".join(rng.choices(fragments, k=12))) for n in range(10, 200)]
    pq.write_table(
        pa.table(list(map(list, zip(*rows))), ["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    result_rows = collect_rows(queries.license_scan(spark, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in result_rows],
        [reference_license_matches(*row) for row in rows],
    )
    for *_, base_labels, labels, score in result_rows:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.7 <= score <= 1 if labels else score == 0


def test_detects_every_notice_at_correct_position_without_shuffle(table):
    rows = [
        (n, f"{generate_text(n, n)} {notice.text.upper()} {generate_text(n, n % 3)}")
        for n, notice in enumerate(LICENSE_NOTICES)
    ]
    result_df = scan_licenses(
        with_conflicting_columns(table(TEXT_SCHEMA, rows)), LICENSE_NOTICES
    )
    assert "Exchange" not in get_physical_plan(result_df)
    for n, _, matches in result_df.collect():
        assert (n, LICENSE_NOTICES[n].label, n, 1.0) in matches


def test_fuzzy_match_requires_key_phrases_and_word_positions(table):
    template = LicenseTemplate(
        "demo",
        "anyone may copy this work freely if credit is given",
        ("copy this work",),
    )
    texts = {
        "exact": "anyone may copy this work freely if credit is given",
        "word added": "so anyone may copy this work quite freely if credit is given",
        "start cut off": "may copy this work freely if credit is given",
        "phrase broken": "anyone may copy that work freely if credit is given",
        "out of position": "if credit is given x x x x x copy this work x x x x x anyone may freely",
        "phrase alone": "do not copy this work",
    }
    result_rows = scan_licenses(
        table("doc_id string, text string", texts.items()), [template]
    ).collect()
    best_scores = {
        name: max((match["score"] for match in matches), default=0)
        for name, _, matches in result_rows
    }
    assert 0.8 < best_scores.pop("start cut off") < 1
    assert best_scores == {
        "exact": 1,
        "word added": 1,
        "phrase broken": 0,
        "out of position": 0,
        "phrase alone": 0,
    }
