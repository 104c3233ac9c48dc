"""License notice detection using a positional inverted index of each template's rarest words.

The first pass computes the inverse document frequency (IDF) of every template word. Each template is then indexed by
its highest-IDF words and their positions, using just enough words that no text can reach the minimum score without
containing one. In the second pass, each index hit in a document yields a candidate start position for a template.
Candidates are verified by checking the template's words at their relative positions and matching its key phrases.

The second pass needs no shuffle, and the index size depends only on the templates, not on the corpus.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_repeat,
    col,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from credit_signals.functions.columns import nested_literal
from credit_signals.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from credit_signals.llm.text import lower_ascii, null_to_empty

# Matches a word in ASCII-lowercased text: a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEMPLATES_TYPE = (
    "array<struct<label: string, slack: int, mass: double, phrases: array<string>, "
    "words: array<struct<word: string, position: int, idf: double>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*BASE_PHRASES, *LICENSE_NOTICES),
    min_score: float = 0.7,
    slack: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find all occurrences of ``templates`` in the full text of each document.

    A candidate's ``score`` is the IDF-weighted fraction of template words found within ``slack`` words of their
    expected position. It matches if the score is at least ``min_score`` and all key phrases are present. A notice
    with inserted or deleted words may match at several adjacent start positions.

    Returns one row per input row, even for null or duplicate ids, with the id, ``n_words`` and ``matches``. Matches
    are ordered by position and contain ``template`` (its index), ``label``, ``start`` (0-based word offset) and
    ``score``. Null text is treated as empty.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    if not templates or not all(_tokenize(template.text) for template in templates):
        raise ValueError("there must be templates, and each must have a word")
    words = regexp_extract_all(
        lower_ascii(null_to_empty(text_col)), lit(_WORD_PATTERN), 0
    )
    tokenized_df = docs.select(col(id_col).alias("id"), words.alias("words"))
    idf = _compute_idf(
        tokenized_df,
        {word for template in templates for word in _tokenize(template.text)},
    )
    weighted_templates = [
        _build_weighted_template(template, idf, slack) for template in templates
    ]

    # Encode each candidate as one integer, start * len(templates) + template, for hash-based deduplication.
    postings = defaultdict(list)
    for index, template in enumerate(templates):
        for term in _select_index_terms(
            weighted_templates[index], min_score if template.key_phrases else 1.0
        ):
            postings[term["word"]].append(index - term["position"] * len(templates))
    candidates = _candidate_positions(postings, len(templates))
    matches = array_compact(
        transform(
            candidates,
            lambda candidate: _verify_candidate(
                candidate, weighted_templates, min_score
            ),
        )
    )
    n_words = size("words").cast("long")
    return tokenized_df.select(
        col("id").alias(id_col), n_words.alias("n_words"), matches.alias("matches")
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(tokenized_df: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    doc_terms = array_distinct(
        F.filter("words", lambda word: word.isin(sorted(vocabulary)))
    )
    doc_freq = dict(
        tokenized_df.select(explode_outer(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = tokenized_df.count()
    return {
        word: 1 + math.log((n_docs + 1) / (doc_freq.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_weighted_template(
    template: LicenseTemplate, idf: Mapping[str, float], slack: int
) -> dict:
    words = _tokenize(template.text)
    return {
        "label": template.label,
        "slack": slack if template.key_phrases else 0,
        "mass": sum(idf[word] for word in words),
        "phrases": [
            f" {' '.join(_tokenize(phrase))} "
            for phrase in template.key_phrases or [template.text]
        ],
        "words": [
            {"word": word, "position": position, "idf": idf[word]}
            for position, word in enumerate(words)
        ],
    }


def _select_index_terms(template: dict, min_score: float) -> list[dict]:
    """Select the fewest highest-IDF words such that any text reaching ``min_score`` contains at least one."""
    index_terms = []
    idf_budget = (1 - min_score) * template["mass"]
    for term in sorted(template["words"], key=lambda term: -term["idf"]):
        if idf_budget > -1e-9:
            index_terms.append(term)
            idf_budget -= term["idf"]
    return index_terms


def _candidate_positions(postings: Mapping[str, list[int]], n_templates: int) -> Column:
    """Return the distinct encoded candidates from a document's index hits, in ascending order."""
    inverted_index = nested_literal(postings, "map<string, array<long>>")

    def lookup_candidates(word: Column, position: Column) -> Column:
        candidates = transform(
            inverted_index[word],
            lambda posting: position.cast("long") * n_templates + posting,
        )
        return when(word.isin(sorted(postings)), candidates)

    return sort_array(
        array_distinct(flatten(array_compact(transform("words", lookup_candidates))))
    )


def _verify_candidate(
    candidate: Column, templates: list[dict], min_score: float
) -> Column:
    """Return the match struct for an encoded candidate, or null if it does not match."""
    template_index = pmod(candidate, len(templates)).cast("int")
    start = floor(candidate / len(templates)).cast("int")
    template = nested_literal(templates, _TEMPLATES_TYPE)[template_index]
    slack = template["slack"]
    # Left-pad a window that begins before the text with empty strings to keep relative positions aligned.
    n_padding = greatest(slack - start, lit(0))
    window_words = F.slice(
        "words",
        start - slack + n_padding + 1,
        size(template["words"]) + 2 * slack - n_padding,
    )

    def match_window(window: Column) -> Column:
        def add_missing_idf(acc: Column, term: Column) -> Column:
            nearby_words = F.slice(window, term["position"] + 1, 2 * slack + 1)
            return acc + when(
                array_contains(nearby_words, term["word"]), 0.0
            ).otherwise(term["idf"])

        score = (
            1
            - aggregate(template["words"], lit(0.0), add_missing_idf) / template["mass"]
        )
        window_text = concat_ws(" ", lit(""), window, lit(""))
        has_phrases = forall(
            template["phrases"], lambda phrase: window_text.contains(phrase)
        )
        match = struct(
            template_index.alias("template"),
            template["label"].alias("label"),
            greatest(start, lit(0)).cast("long").alias("start"),
            score.alias("score"),
        )
        return when(has_phrases & (score >= min_score), match)

    return _evaluate_once(
        concat(array_repeat(lit(""), n_padding), window_words), match_window
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return transform(array(value), func)[0]
