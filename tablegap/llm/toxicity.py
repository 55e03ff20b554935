"""Score texts for toxicity after deobfuscating them.

The classifier is a noisy-OR model over terms (words and their prefix stems): each occurrence of a term can
independently make a text toxic, at a rate learned from labels. Rates are non-negative, so benign words cannot
offset abuse, and length alone is not evidence of toxicity.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegap.llm.batches import (
    array_from_buffers,
    slice_batches,
    array_to_buffers,
    split_words,
    value_counts,
)
from tablegap.llm.deobfuscation import (
    Deobfuscator,
    common_doubled_words,
    fit_character_model,
    deobfuscate_texts,
)
from tablegap.llm.rows import (
    stage_with_broadcast_hint,
    configure_arrow_batch_size,
    sanitize_text,
)
from tablegap.plans.staging import stage

_STEM_LENGTHS = (4, 5, 6)
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = "“”„‘’‚«»‹›¡¿…–—"

# A candidate term must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 3
# Prior that keeps the lexicon sparse: each term is counted as appearing in one extra clean text.
_CLEAN_PSEUDOCOUNT = 1.0
_FIT_STEPS = 500
_NEGLIGIBLE_RATE = 1e-7

# Term frequency is capped, then normalised by the square root of the text's word count. The word count is clipped to
# the short and long text bounds so that padding cannot hide toxic terms.
_TERM_FREQUENCY_CAP = 8
_SHORT_TEXT, _LONG_TEXT = 100, 1000


class ToxicityModel(NamedTuple):
    """A character model for deobfuscation and noisy-OR rates: P(clean) = exp(-base_rate - sum(rate * exposure))."""

    character_costs: np.ndarray
    common_words: frozenset[str]
    lexicon: dict[str, float]
    base_rate: float


def _iter_term_forms(
    deobfuscated: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (term per distinct word, dictionary codes, row indices) for whole words and then for each stem length."""
    data, offsets = array_to_buffers(deobfuscated)
    words = split_words(
        array_from_buffers(
            data.tobytes().translate(_PUNCTUATION_TO_SPACES), offsets, pa.string()
        )
    )
    trimmed = pc.utf8_trim(words.distinct, _UNICODE_PUNCTUATION)
    yield trimmed, words.codes, words.rows
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(trimmed, length, len(data) + length, "*")
        yield pc.if_else(
            pc.greater_equal(pc.utf8_length(trimmed), length), stems, None
        ), words.codes, words.rows


def _compute_exposures(
    word_to_term: pa.Array, codes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index, term index and exposure (capped, length-normalised frequency) of each row-term pair."""
    term_idx = word_to_term.fill_null(-1).to_numpy()
    positions = np.flatnonzero((term_idx >= 0)[codes])
    pairs, term_freqs = value_counts(rows[positions] << 32 | term_idx[codes[positions]])
    row_idx = pairs >> 32
    length_norm = np.sqrt(_SHORT_TEXT / np.bincount(rows).clip(_SHORT_TEXT, _LONG_TEXT))
    return (
        row_idx,
        pairs & 0xFFFFFFFF,
        np.minimum(term_freqs, _TERM_FREQUENCY_CAP) * length_norm[row_idx],
    )


def _find_terms(deobfuscated: pa.Array, terms: pa.Array) -> list[np.ndarray]:
    """Return the concatenated `_compute_exposures` results for all words and stems that match `terms`."""
    matches = [
        _compute_exposures(pc.index_in(forms, terms), codes, rows)
        for forms, codes, rows in _iter_term_forms(deobfuscated)
    ]
    return [np.concatenate(arrays) for arrays in zip(*matches)]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for forms, codes, rows in _iter_term_forms(batch["text"]):
            encoded_terms = forms.dictionary_encode()
            row_idx, term_idx, exposure = _compute_exposures(
                encoded_terms.indices, codes, rows
            )
            sums = [
                np.bincount(term_idx, weights).astype(float)
                for weights in (None, is_toxic[row_idx], exposure)
            ]
            yield pa.record_batch(
                [encoded_terms.dictionary, *sums],
                names=["term", "texts", "toxic", "exposure"],
            )


def _select_candidate_terms(
    examples: DataFrame, num_toxic: int, num_clean: int
) -> pa.Table:
    """Return terms in multiple toxic examples with a lift of at least `_MIN_LIFT`, and their total `exposure`."""
    return (
        examples.mapInArrow(
            _count_terms, "term string, texts double, toxic double, exposure double"
        )
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in ("texts", "toxic", "exposure")])
        .filter(
            f"toxic > 1 AND toxic * {num_clean} >= {_MIN_LIFT} * (texts - toxic) * {num_toxic}"
        )
        .toArrow()
        .sort_by("term")
    )


def _fit_rates(
    toxic_terms: pa.Table,
    total_exposures: np.ndarray,
    num_toxic: int,
    num_examples: int,
) -> tuple[np.ndarray, float]:
    """Fit the term rates and base rate by expectation-maximisation.

    Each step splits the responsibility for a toxic example among its terms, so redundant terms decay towards zero.
    `toxic_terms` lists the terms of each toxic example. Clean examples affect term rates through `total_exposures`.
    """
    example_ids, term_idx, exposure = (
        column.to_numpy() for column in toxic_terms.sort_by("example").columns
    )
    row_idx = np.unique(example_ids, return_inverse=True)[1]
    rates = (
        np.bincount(term_idx, exposure, len(total_exposures))
        / (total_exposures + 2)
        / 2
    )
    base_rate = 0.5 / (num_examples + 2)
    for _ in range(_FIT_STEPS):
        inverse_prob = -1 / np.expm1(
            -base_rate - np.bincount(row_idx, rates[term_idx] * exposure, num_toxic)
        )
        rates = (
            rates
            * np.bincount(term_idx, exposure * inverse_prob[row_idx], len(rates))
            / (total_exposures + _CLEAN_PSEUDOCOUNT)
        )
        base_rate = (base_rate * inverse_prob.sum() + 0.5) / (num_examples + 2)
        is_active = rates[term_idx] > _NEGLIGIBLE_RATE
        row_idx = row_idx[is_active]
        term_idx = term_idx[is_active]
        exposure = exposure[is_active]
    return rates, float(base_rate)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the character model on all of `docs` and the lexicon on at most `max_examples` labelled documents.

    Examples are sampled by a hash of their id. `max_examples` is the only limit: texts are never truncated and every
    candidate term is fitted. It also limits the training data collected to the driver.

    Null labels and ids are ignored, an id with conflicting labels is treated as toxic, and duplicate ids are
    deduplicated to the lexicographically greatest text. Without toxic examples, every text scores below 0.5.
    """
    deobfuscator_args = fit_character_model(docs, text_col), common_doubled_words(
        docs, text_col
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    examples = (
        texts.join(stage_with_broadcast_hint(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    examples = stage(
        deobfuscate_texts(examples, *deobfuscator_args).selectExpr(
            "id", "toxic", "restored AS text"
        )
    )
    num_toxic, num_examples = examples.selectExpr("count_if(toxic)", "count(*)").first()
    candidates = _select_candidate_terms(examples, num_toxic, num_examples - num_toxic)
    terms = pa.array(candidates["term"].to_pylist(), pa.string())

    def extract_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_idx, term_idx, exposure = _find_terms(batch["text"], terms)
            yield pa.record_batch(
                {
                    "example": batch["example"].take(row_idx),
                    "term": term_idx,
                    "exposure": exposure,
                }
            )

    toxic_examples = examples.filter("toxic").selectExpr(
        "xxhash64(id) AS example", "text"
    )
    toxic_terms = toxic_examples.mapInArrow(
        extract_terms, "example long, term long, exposure double"
    ).toArrow()
    rates, base_rate = _fit_rates(
        toxic_terms, candidates["exposure"].to_numpy(), num_toxic, num_examples
    )
    lexicon = {
        term: rate
        for term, rate in zip(terms.to_pylist(), rates.tolist())
        if rate > _NEGLIGIBLE_RATE
    }
    return ToxicityModel(*deobfuscator_args, lexicon, base_rate)


def _build_score_column(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_args = docs.sparkSession.sparkContext.broadcast(
        (model.character_costs, model.common_words)
    )
    terms = pa.array(list(model.lexicon), pa.string())
    rates = np.array(list(model.lexicon.values()), float)
    base_rate = model.base_rate

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(*broadcast_args.value)
        for texts in batches:
            scores = [np.empty(0)]
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                row_idx, term_idx, exposure = _find_terms(
                    deobfuscator.restore(batch["text"]), terms
                )
                scores.append(
                    -np.expm1(
                        -base_rate
                        - np.bincount(row_idx, rates[term_idx] * exposure, len(batch))
                    )
                )
            yield pa.array(np.concatenate(scores))

    return score_batches(sanitize_text(text_col))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace `score`, the probability that the full text is toxic.

    The score depends only on the text, so duplicate rows score the same. Null and empty texts use only the base rate.
    """
    return docs.withColumn("score", _build_score_column(docs, model, text_col))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score strictly below `threshold`, preserving all columns regardless of their names.

    Texts are scored without truncation, and null and empty texts use only the base rate. Duplicate rows are kept or
    dropped together, ids are ignored, and empty input yields an empty result.
    """
    return docs.filter(_build_score_column(docs, model, text_col) < threshold)
