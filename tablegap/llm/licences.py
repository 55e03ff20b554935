"""Licence detection by the Dice coefficient of word bigrams, using only Spark built-in functions and no shuffle."""

import json
import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablegap.llm.licence_templates import RIGHTS_RESERVED, TEMPLATES

# Templates are embedded in the query plan as a literal, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 5_000_000

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
# Lines containing only comment markers also count as blank.
_PARAGRAPH_SEPARATOR_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_SEPARATOR_PATTERN = r"[.!?]\s"
_COMPILED_TEMPLATES_SCHEMA = "array<struct<licence: string, span: int, bigrams: array<bigint>, required: array<bigint>>>"
_MATCHES_SCHEMA = "array<struct<dice: double, licence: string>>"
_ROUNDING_TOLERANCE = 1e-9


def _normalise_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _words(folded: Column) -> Column:
    return F.array_remove(F.split(folded, _WORD_SEPARATOR_PATTERN), "")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if it is referenced multiple times."""
    return F.transform(F.array(value), func)[0]


def _bigrams_in_order(words: Column) -> Column:
    """Return the 64-bit hashes of all word bigrams, in text order."""
    num_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    left_words = F.slice(words, 1, num_bigrams)
    right_words = F.slice(words, 2, num_bigrams)
    return F.zip_with(
        left_words, right_words, lambda left, right: F.xxhash64(left, right)
    )


def _distinct_bigrams(words: Column) -> Column:
    return F.array_distinct(_bigrams_in_order(words))


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str, str]]
) -> list[Row]:
    """Normalise and tokenize the templates with the same expressions used for documents."""
    if sum(len(text) for _, text, _ in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates may hold {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    raw_template = F.explode(
        F.from_json(F.lit(json.dumps(list(templates))), "array<array<string>>")
    ).alias("given")
    template_words, required_words = (
        _words(_normalise_text(F.col("given")[i])) for i in (1, 2)
    )
    return (
        spark.range(0, 1, 1, 1)
        .select(raw_template)
        .select(
            F.expr("given[0] AS licence"),
            template_words.alias("words"),
            _distinct_bigrams(required_words).alias("required"),
        )
        .withColumn("bigrams", _distinct_bigrams(F.col("words")))
        .filter("size(bigrams) > 0")
        .collect()
    )


def _select_prefilter_keywords(templates: list[Row], threshold: float) -> list[str]:
    """Select a small set of long keywords such that any text matching a template contains at least one.

    A match shares at least threshold / (2 - threshold) of the template's bigrams. Once the fraction of bigrams not
    covered by a keyword falls below that, every match must contain a keyword.
    """
    keywords: list[str] = []
    for template in sorted(templates, key=lambda template: len(template.words)):
        uncovered = {
            bigram
            for bigram in pairwise(template.words)
            if not any(keyword in " ".join(bigram) for keyword in keywords)
        }
        while (
            len(uncovered)
            >= math.ceil(
                len(template.bigrams) * threshold / (2 - threshold)
                - _ROUNDING_TOLERANCE
            )
            > 0
        ):
            keywords.append(
                max(
                    (word for bigram in uncovered for word in bigram),
                    key=lambda word: (len(word), word),
                )
            )
            uncovered = {
                bigram for bigram in uncovered if keywords[-1] not in " ".join(bigram)
            }
    return [
        word
        for word in keywords
        if not any(other != word and other in word for other in keywords)
    ]


def _split_passages(text: Column) -> Column:
    passages = (
        F.split(text, separator)
        for separator in (
            _PARAGRAPH_SEPARATOR_PATTERN,
            "\n",
            _SENTENCE_SEPARATOR_PATTERN,
        )
    )
    return F.array_distinct(F.concat(F.array(text), *passages))


def _rank(match: Column) -> Column:
    return F.struct(
        (match.licence == RIGHTS_RESERVED).alias("last"),
        (-match.dice).alias("gap"),
        match.licence,
    )


def _sort_by_rank(matches: Column) -> Column:
    return F.array_sort(
        matches,
        lambda a, b: (_rank(a) > _rank(b)).cast("int")
        - (_rank(a) < _rank(b)).cast("int"),
    )


def _has_required_bigrams(bigrams: Column, template: Column) -> Column:
    return F.forall(template.required, lambda bigram: F.array_contains(bigrams, bigram))


def _score_template(bigrams: Column, template: Column) -> Column:
    dice = (
        2
        * F.size(F.array_intersect(bigrams, template.bigrams))
        / (F.size(bigrams) + F.size(template.bigrams))
    )
    score = F.when(_has_required_bigrams(bigrams, template), dice).otherwise(0.0)
    return F.struct(score.alias("dice"), template.licence.alias("licence"))


def _best_template(bigrams: Column, templates: Column, threshold: float) -> Column:
    """Return an array containing the passage's best match, or an empty array if there is none."""

    def could_match(template: Column) -> Column:
        sizes = F.size(bigrams), F.size(template.bigrams)
        return 2 * F.least(*sizes) / (sizes[0] + sizes[1]) >= threshold

    matches = F.transform(
        F.filter(templates, could_match),
        lambda template: _score_template(bigrams, template),
    )
    return F.slice(
        _sort_by_rank(F.filter(matches, lambda match: match.dice >= threshold)), 1, 1
    )


def _matching_windows(
    ordered_bigrams: Column, templates: Column, threshold: float
) -> Column:
    """Return all template-length sliding windows that match, with their `start` and `end` bigram positions."""

    def filter_candidates(shared_bigrams: Column) -> Column:
        def could_match(template: Column) -> Column:
            min_overlap = (
                F.size(template.bigrams) * (threshold / (2 - threshold))
                - _ROUNDING_TOLERANCE
            )
            overlap = F.size(F.array_intersect(template.bigrams, shared_bigrams))
            return (
                (F.size(shared_bigrams) >= min_overlap)
                & _has_required_bigrams(shared_bigrams, template)
                & (overlap >= min_overlap)
            )

        return F.filter(templates, could_match)

    def match_template(template: Column) -> Column:
        def score_window(start: Column) -> Column:
            match = _evaluate_once(
                F.array_distinct(F.slice(ordered_bigrams, start, template.span)),
                lambda bigrams: _score_template(bigrams, template),
            )
            return F.struct(
                start.alias("start"),
                (start + template.span).alias("end"),
                match.alias("match"),
            )

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(ordered_bigrams) - template.span + 1, F.lit(1))
        )
        return F.filter(
            F.transform(starts, score_window),
            lambda window: window.match.dice >= threshold,
        )

    shared_bigrams = F.array_intersect(
        F.array_distinct(F.flatten(templates.bigrams)), ordered_bigrams
    )
    return F.flatten(
        F.transform(_evaluate_once(shared_bigrams, filter_candidates), match_template)
    )


def _resolve_overlapping_windows(windows: Column) -> Column:
    """Scan windows from left to right and return their matches, keeping the better match when two overlap."""

    def merge_window(acc: Column, window: Column) -> Column:
        def build_state(finalised_matches: Column) -> Column:
            return F.struct(
                finalised_matches.alias("kept"),
                F.array(window.match).alias("best"),
                window.end.alias("end"),
            )

        return (
            F.when(
                window.start >= acc.end, build_state(F.array_union(acc.kept, acc.best))
            )
            .when(_rank(window.match) < _rank(acc.best[0]), build_state(acc.kept))
            .otherwise(acc)
        )

    empty_matches = F.array().cast(_MATCHES_SCHEMA)
    initial_state = F.struct(
        empty_matches.alias("kept"), empty_matches.alias("best"), F.lit(0).alias("end")
    )
    return F.aggregate(
        F.sort_array(windows),
        initial_state,
        merge_window,
        lambda acc: F.array_union(acc.kept, acc.best),
    )


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str, str]] = TEMPLATES,
    threshold: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect licences by comparing each full text, paragraph, line and sentence with templates of compatible size.

    Each template is a (licence, text, required phrase) tuple. A match must contain all bigrams of the required phrase,
    which may be empty. Case and punctuation are ignored. A passage matches its best template if their Dice coefficient
    is at least `threshold`. Each template is also compared with a sliding window of the same word count, regardless of
    document length, so copyright notices or other surrounding text cannot prevent a match.

    Returns one row per input row with its id, the best match's `licence` and `dice`, and a sorted array of all detected
    `licences`. Ties are broken by licence name, and "All rights reserved" is the best match only if nothing else
    matches. Unmatched texts, including null or empty ones, get null, 0 and an empty array. Rows are processed
    independently regardless of id, all other columns are dropped, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    compiled = _compile_templates(docs.sparkSession, templates)
    template_records = [
        {**row.asDict(), "words": None, "span": len(row.words) - 1} for row in compiled
    ]
    templates_col = F.from_json(
        F.lit(json.dumps(template_records)), _COMPILED_TEMPLATES_SCHEMA
    )
    keywords = F.lit(_select_prefilter_keywords(compiled, threshold)).cast(
        "array<string>"
    )

    def find_matches(text: Column) -> Column:
        passage_bigrams = F.transform(
            F.transform(_split_passages(text), _words), _distinct_bigrams
        )
        passage_matches = F.flatten(
            F.transform(
                passage_bigrams,
                lambda bigrams: _best_template(bigrams, templates_col, threshold),
            )
        )
        windows = _evaluate_once(
            _evaluate_once(_words(text), _bigrams_in_order),
            lambda bigrams: _matching_windows(bigrams, templates_col, threshold),
        )
        return F.concat(passage_matches, _resolve_overlapping_windows(windows))

    def get_ranked_matches(text: Column) -> Column:
        has_keyword = F.exists(keywords, lambda word: F.contains(text, word))
        return F.when(has_keyword, _sort_by_rank(find_matches(text))).otherwise(
            F.array().cast(_MATCHES_SCHEMA)
        )

    # Explode a single-element array so the matches are evaluated once, even though several columns reference them.
    matches = F.explode_outer(
        F.transform(F.array(_normalise_text(F.col(text_col))), get_ranked_matches)
    )
    return docs.select(F.col(id_col).alias("id"), matches.alias("matches")).select(
        F.col("id").alias(id_col),
        F.expr("get(matches, 0).licence AS licence"),
        F.expr("coalesce(get(matches, 0).dice, 0D) AS dice"),
        F.expr("sort_array(array_distinct(matches.licence)) AS licences"),
    )
