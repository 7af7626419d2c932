"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Terms are matched by a Levenshtein automaton over the lexicon's trie. Context distinguishes quotation from abuse: a
hit is down-weighted inside quotation marks or after a reporting word, and up-weighted near a second-person word.
Logistic regression maps a text's total evidence and length to a score. The lexicon and the coefficients are learned
from labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bit_or,
    col,
    concat,
    count_if,
    desc,
    exp,
    expr,
    inline,
    length,
    lit,
    log1p,
    make_valid_utf8,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from beanmart.llm.batches import (
    TokenizedTexts,
    mix64,
    get_bytes_and_offsets,
    iter_string_chunks,
    iter_text_batches,
)
from beanmart.llm.documents import Documents
from beanmart.llm.expressions import null_to_empty, with_struct_fields
from beanmart.llm.lexicon import SUFFIX_WILDCARD, NO_TERM, LexiconAutomaton
from beanmart.llm.word_lists import SECOND_PERSON_WORDS, REPORTING_WORDS
from beanmart.runtime import CountedFrame, scratch_space

# For each context type: the search window around a hit, in words, and the multiplier applied to the hit's weight.
QUOTATION_WINDOW, QUOTED = 24, 0.1
REPORTING_WINDOW, REPORTED = 4, 0.35
ADDRESSING_WINDOW, ADDRESSED = 3, 1.5

# Weight multiplier per edit for fuzzy matches, and the maximum size of the allowlist of benign words resembling terms.
EDIT_DISCOUNT = 0.85
MAX_ORDINARY_WORDS = 50_000

# Prior probability that a word is abusive, and the assumed share of such a word's occurrences in toxic texts.
TERM_PRIOR = 0.005
TERM_TOXIC_SHARE = 0.9
MIN_TERM_PROBABILITY = 0.2

# A term with at least this probability explains a text's toxic label, so the text isn't evidence for its rarer words.
HIGH_CONFIDENCE_PROBABILITY = 0.9

# Allowed stem lengths, and the minimum number of distinct continuations in toxic texts: "idiot", "idiots", "idiotic".
STEM_LENGTHS = range(4, 9)
MIN_STEM_BRANCHES = 3

# Intercept and coefficients of log(1 + evidence) and log(1 + words). Used as initial values and prior mean in fitting.
PRIOR_COEFFICIENTS = (-3.0, 5.0, 0.0)

_QUOTATION_MARKS = '"“”„«»'
_EDGE_SYMBOLS = _QUOTATION_MARKS + "!$*@'‘’¡¿…"

# ASCII punctuation that separates words. Excludes symbols that may replace a letter, as in "id!ot".
_SEPARATORS = b"#%&()+,-./:;<=>?[\\]^_`{|}~"
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

# Maps leetspeak digits and symbols to the letters they resemble.
_LEETSPEAK_TO_LETTERS = bytes.maketrans(b"013457@$!", b"oieastasi")

_WORD_USAGE_SCHEMA = "word string, neighbours int, label boolean, bit int"
_MATCH_STATS_SCHEMA = "struct<n_words: bigint, n_hits: bigint, n_misspelled: bigint, n_quoted: bigint, evidence: double>"


@dataclass(frozen=True)
class Term:
    """A lexicon entry: a lowercase ``word``, or a stem such as ``idiot*`` that matches any suffix but allows no edits.

    A fuzzy match of a word has the weight ``weight * edit_discount ** edits``.
    """

    word: str
    weight: float = 1.0
    edit_discount: float = EDIT_DISCOUNT


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients, defined manually or learned by ``fit_toxicity``.

    ``ordinary_words`` is an allowlist of benign words that would otherwise match a term, such as "idiom" for "idiot".
    """

    terms: Sequence[Term]
    ordinary_words: Sequence[str] = ()
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1, based only on the text), ``predicted`` (1 if score >= 0.5, else 0) and match statistics.

    The statistics are ``n_words``, ``n_hits``, the ``n_misspelled`` and ``n_quoted`` hits, and the total ``evidence``.
    Null and empty texts are scored like any other text without hits. Each row is scored independently.
    """

    def compute_match_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = LexiconAutomaton([term.word for term in model.terms])
        for texts in iter_string_chunks(batches):
            yield _extract_features(texts, model, automaton)

    with_stats = with_struct_fields(
        docs,
        arrow_udf(compute_match_stats, _MATCH_STATS_SCHEMA)(
            make_valid_utf8(null_to_empty(text_column))
        ),
    )
    intercept, evidence_coef, length_coef = model.coefficients
    logit = (
        intercept + evidence_coef * log1p("evidence") + length_coef * log1p("n_words")
    )
    score = 1 / (1 + exp(-logit))
    return with_stats.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Collection[str] = (),
    max_examples: int = 20_000,
    max_terms: int = 1_000,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents that ``labels`` marks as toxic (1) or clean (0).

    The lexicon contains the ``seed_terms`` and up to ``max_terms`` words and stems that occur mostly in toxic texts.
    Occurrences are deduplicated by their adjacent words, so duplicates of a toxic text don't mark all its words as
    abusive. Lower-confidence terms need evidence from toxic texts that contain no high-confidence term.
    Null labels are ignored. If either class has no examples, the model contains only the seed terms.
    """
    seeds = [Term(word) for word in sorted({term.lower() for term in seed_terms})]
    labelled = Documents(docs, id_column, text_column).with_examples(
        labels, col(label_column) == 1, max_examples
    )
    with scratch_space(docs.sparkSession) as save:
        text = make_valid_utf8(null_to_empty("text")).alias("text")
        examples = save(
            labelled.filter(col("label").isNotNull()).select(text, "label")
        ).frame
        word_counts = save(
            _count_word_contexts(examples), toxic=F.sum("toxic"), clean=F.sum("clean")
        )
        if not (word_counts.measured["toxic"] and word_counts.measured["clean"]):
            return ToxicityModel(seeds)
        model = _build_model_with_allowlist(
            seeds + _learn_terms(examples, word_counts, seeds, max_terms),
            word_counts.frame,
        )
        features = score_toxicity(examples, model).select(
            log1p("evidence"), log1p("n_words"), "label"
        )
        return replace(
            model,
            coefficients=_fit_logistic_regression(
                np.array(sorted(features.collect()), float)
            ),
        )


def _translate(strings: pa.Array, table: bytes) -> pa.Array:
    text, offsets = get_bytes_and_offsets(strings)
    buffers = map(pa.py_buffer, (offsets, text.tobytes().translate(table)))
    return pa.LargeStringArray.from_buffers(len(strings), *buffers)


def _tokenise(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array]:
    """Return the tokens and their normalised vocabulary: lowercased, edge symbols trimmed and leetspeak decoded."""
    tokens = TokenizedTexts.of(_translate(texts, _SEPARATORS_TO_SPACES))
    trimmed = pc.utf8_lower(pc.utf8_trim(tokens.vocabulary, _EDGE_SYMBOLS))
    return tokens, pc.if_else(
        pc.ascii_is_decimal(trimmed),
        trimmed,
        _translate(trimmed, _LEETSPEAK_TO_LETTERS),
    )


def _is_in(words: pa.Array, value_set: Collection[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(list(value_set), words.type)).to_numpy(
        zero_copy_only=False
    )


def _extract_features(
    texts: pa.Array, model: ToxicityModel, automaton: LexiconAutomaton
) -> pa.StructArray:
    """Compute the ``_MATCH_STATS_SCHEMA`` fields for each text."""
    tokens, vocabulary = _tokenise(texts)
    term_by_word, edits_by_word = automaton.match(vocabulary)
    is_hit = (term_by_word != NO_TERM) & ~_is_in(vocabulary, model.ordinary_words)
    hits = np.flatnonzero(is_hit[tokens.codes])
    text_indices = np.searchsorted(tokens.offsets, hits, side="right") - 1
    term_indices = term_by_word[tokens.codes[hits]]
    edits = edits_by_word[tokens.codes[hits]]

    def has_cue_in_window(cues: Collection[str], before: int, after: int) -> np.ndarray:
        cue_positions = np.flatnonzero(_is_in(vocabulary, cues)[tokens.codes])
        start = np.maximum(hits - before, tokens.offsets[text_indices])
        end = np.minimum(hits + after + 1, tokens.offsets[text_indices + 1])
        return np.searchsorted(cue_positions, end) > np.searchsorted(
            cue_positions, start
        )

    is_quoted = _is_quoted(tokens, hits, text_indices)
    is_addressed = has_cue_in_window(
        SECOND_PERSON_WORDS, ADDRESSING_WINDOW, ADDRESSING_WINDOW
    )
    is_reported = has_cue_in_window(REPORTING_WORDS, REPORTING_WINDOW, 0)
    context_weights = np.select(
        [is_quoted, is_addressed, is_reported], [QUOTED, ADDRESSED, REPORTED], 1.0
    )
    weights = np.array([term.weight for term in model.terms])[term_indices]
    discounts = np.array([term.edit_discount for term in model.terms])[term_indices]
    match_stats = {
        "n_words": tokens.counts,
        "n_hits": np.bincount(text_indices, minlength=len(texts)),
        "n_misspelled": np.bincount(text_indices[edits > 0], minlength=len(texts)),
        "n_quoted": np.bincount(text_indices[is_quoted], minlength=len(texts)),
        "evidence": np.bincount(
            text_indices, weights * discounts**edits * context_weights, len(texts)
        ).astype(float),
    }
    return pa.record_batch(match_stats).to_struct_array()


def _is_quoted(
    tokens: TokenizedTexts, hits: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return whether each hit follows an odd number of quotation marks in its text and has one nearby on both sides."""
    lengths = pc.binary_length(tokens.vocabulary).to_numpy()
    positions_by_side = []
    for side, trim in enumerate((pc.utf8_ltrim, pc.utf8_rtrim)):
        trimmed_lengths = pc.binary_length(
            trim(tokens.vocabulary, _QUOTATION_MARKS)
        ).to_numpy()
        # A quote before token n has position 2n, and one after it 2n + 1. A standalone quote is counted once.
        has_quote = (trimmed_lengths < lengths) & (trimmed_lengths >= side)
        positions_by_side.append(2 * np.flatnonzero(has_quote[tokens.codes]) + side)
    quote_positions = np.sort(np.concatenate(positions_by_side))

    def count_quotes_before(token_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            quote_positions,
            2
            * np.clip(
                token_indices,
                tokens.offsets[text_indices],
                tokens.offsets[text_indices + 1],
            ),
        )

    quote_counts = np.searchsorted(quote_positions, 2 * hits + 1)
    is_open = (
        quote_counts - count_quotes_before(tokens.offsets[text_indices])
    ) % 2 == 1
    return (
        is_open
        & (count_quotes_before(hits - QUOTATION_WINDOW) < quote_counts)
        & (quote_counts < count_quotes_before(hits + QUOTATION_WINDOW))
    )


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count the distinct contexts (previous and next word) of each ``word`` in ``toxic`` and ``clean`` texts.

    Each toxic text also sets one bit of the 64-bit ``witnesses`` bitmap, to distinguish one long text from many texts.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            tokens, vocabulary = _tokenise(batch["text"])
            hashes, text_indices = tokens.hashes(), tokens.owners()
            # Pad between texts so that contexts don't cross text boundaries.
            positions = np.arange(len(hashes)) + text_indices + 1
            padded = np.zeros(len(hashes) + len(batch) + 1, np.uint64)
            padded[positions] = hashes
            context_hashes = (
                mix64(padded[positions - 1]) + padded[positions + 1]
            ).astype(np.int32)
            words = vocabulary.cast(pa.string()).take(tokens.codes)
            text_metadata = {
                name: batch[name].take(text_indices) for name in ("label", "bit")
            }
            yield pa.record_batch(
                {"word": words, "neighbours": context_hashes} | text_metadata
            )

    bit_index = when(col("label"), pmod(xxhash64("text"), lit(64)).cast("int"))
    occurrences = examples.withColumn("bit", bit_index).mapInArrow(
        extract_occurrences, _WORD_USAGE_SCHEMA
    )
    contexts = (
        occurrences.filter("word != ''")
        .groupBy("word", "neighbours", "label")
        .agg(F.min("bit").alias("bit"))
    )
    return contexts.groupBy("word").agg(
        count_if("label").alias("toxic"),
        count_if(~col("label")).alias("clean"),
        bit_or(expr("shiftleft(1L, bit)")).alias("witnesses"),
    )


def _learn_terms(
    examples: DataFrame, word_counts: CountedFrame, seeds: list[Term], max_terms: int
) -> list[Term]:
    """Select high-confidence terms, then lower-confidence terms from the toxic texts that remain unexplained."""
    base_rate = word_counts.measured["toxic"] / (
        word_counts.measured["toxic"] + word_counts.measured["clean"]
    )
    confident_terms = _select_predictive_terms(
        word_counts.frame, base_rate, HIGH_CONFIDENCE_PROBABILITY, max_terms
    )
    unexplained = score_toxicity(
        examples.filter("label"), ToxicityModel(seeds + confident_terms)
    ).filter("n_hits = n_misspelled")
    unexplained_counts = _count_word_contexts(
        unexplained.select(*examples.columns)
    ).drop("clean")
    residual_counts = (
        word_counts.frame.select("word", "clean")
        .join(unexplained_counts, "word", "left")
        .fillna(0)
    )
    return confident_terms + _select_predictive_terms(
        residual_counts,
        base_rate,
        MIN_TERM_PROBABILITY,
        max_terms - len(confident_terms),
    )


def _with_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate counts per ``term``: a word, or a stem pooling word forms that may be too rare individually."""

    def build_term_struct(term: Column, branch: Column) -> Column:
        return struct(
            term.alias("term"), when(col("toxic") > 0, branch).alias("branch")
        )

    word = col("word")
    stems = [
        build_term_struct(
            concat(word.substr(1, size), lit(SUFFIX_WILDCARD)), word.substr(size + 1, 1)
        )
        for size in STEM_LENGTHS
    ]
    valid_stems = [
        when(length(word) >= size, stem)
        for size, stem in zip(STEM_LENGTHS, stems, strict=True)
    ]
    candidates = word_counts.select(
        "*",
        inline(array(build_term_struct(word, lit(None).cast("string")), *valid_stems)),
    ).dropna(subset="term")
    term_counts = candidates.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean")),
        bit_or("witnesses").alias("witnesses"),
        bit_count(bit_or(expr("shiftleft(1L, ascii(branch) % 64)"))).alias("branches"),
    )
    return term_counts.filter(
        ~col("term").endswith(SUFFIX_WILDCARD) | (col("branches") >= MIN_STEM_BRANCHES)
    )


def _select_predictive_terms(
    word_counts: DataFrame, base_rate: float, min_probability: float, max_terms: int
) -> list[Term]:
    """Select likely abusive words and stems, weighted by posterior probability and their share of toxic occurrences.

    Occurrences within a text are not independent, so their effective count is capped at the bits set in ``witnesses``.
    """
    toxic, clean = col("toxic"), col("clean")
    term_rate = base_rate + (1 - base_rate) * TERM_TOXIC_SHARE
    log_likelihood_ratio = toxic * math.log(term_rate / base_rate) + clean * math.log(
        (1 - term_rate) / (1 - base_rate)
    )
    log_odds = math.log(
        TERM_PRIOR / (1 - TERM_PRIOR)
    ) + log_likelihood_ratio * try_divide(bit_count("witnesses"), toxic)
    probability = 1 / (1 + exp(-log_odds))
    top_terms = (
        _with_stems(word_counts)
        .filter(probability >= min_probability)
        .orderBy(log_odds.desc(), "term")
        .limit(max_terms)
    )
    return [
        Term(*row)
        for row in top_terms.select(
            "term", probability * toxic / (toxic + clean)
        ).collect()
    ]


def _build_model_with_allowlist(
    terms: list[Term], word_counts: DataFrame
) -> ToxicityModel:
    """Build a model that allowlists benign words from clean texts that fuzzy-match a term or start with a stem.

    Words seen only once suggest a similar number of unseen words, so they reduce the weight of a term's fuzzy matches.
    """
    words = [term.word for term in terms]
    stem_indices = [
        index for index, word in enumerate(words) if word.endswith(SUFFIX_WILDCARD)
    ]

    def find_false_positives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(words)
        for batch in batches:
            term_indices, edits = automaton.match(batch["word"])
            is_benign_form = np.isin(term_indices, stem_indices) & (
                batch["toxic"].to_numpy() < batch["clean"].to_numpy()
            )
            yield batch.append_column("number", pa.array(term_indices)).filter(
                (edits > 0) | is_benign_form
            )

    clean_words = word_counts.filter("clean > 0").select("word", "toxic", "clean")
    false_positives = clean_words.mapInArrow(
        find_false_positives, "word string, toxic bigint, clean bigint, number int"
    )
    allowlist = (
        false_positives.orderBy(desc("clean"), "word")
        .limit(MAX_ORDINARY_WORDS)
        .collect()
    )
    singleton_counts = Counter(row.number for row in allowlist if row.clean == 1)
    adjusted_terms = [
        replace(term, edit_discount=EDIT_DISCOUNT / (1 + singleton_counts[index]))
        for index, term in enumerate(terms)
    ]
    return ToxicityModel(adjusted_terms, [row.word for row in allowlist])


def _fit_logistic_regression(examples: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with a unit Gaussian prior using damped Newton steps. The last column is the label."""
    features = np.column_stack([np.ones(len(examples)), examples[:, :-1]])
    labels = examples[:, -1]
    coefficients = np.array(PRIOR_COEFFICIENTS)
    while True:
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        gradient = (
            features.T @ (probabilities - labels) + coefficients - PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        # A step that changes each logit by at most 1 always reduces the loss.
        max_logit_change = np.abs(features @ step).max()
        coefficients -= step / max(max_logit_change, 1)
        if max_logit_change < 1e-8:
            return tuple(coefficients.tolist())
