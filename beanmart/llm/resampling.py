"""Select documents that resemble a target distribution using importance resampling.

Follows Xie et al., "Data selection for language models via importance resampling" (2023). Two hashed bag-of-n-grams
models are fitted, one to the target and one to the full raw corpus. A document's importance weight is its likelihood
ratio under the two models. Adding Gumbel noise to the log weights and taking the top ``k`` samples ``k`` documents
without replacement, in proportion to their weights.

The features are unigrams and bigrams of words and of word shapes. Shapes capture all-caps text, symbols and repeated
words in any language. The texts are scanned three times and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from beanmart.llm.batches import (
    TokenizedTexts,
    mix64,
    get_bytes_and_offsets,
    iter_string_chunks,
    iter_text_batches,
)
from beanmart.llm.documents import Documents, key_columns
from beanmart.llm.expressions import null_to_empty, with_struct_fields
from beanmart.runtime import scratch_space

# Number of hash buckets for each of the four n-gram types. This bounds the model size.
NUM_HASH_BUCKETS = 2**14
NUM_NGRAM_TYPES = 4

# Weight, in words, of the raw model as a prior for the target model. Without examples the two models are equal.
PRIOR_WORDS = 10_000

# Log weights are normalized to a passage of this many n-grams to avoid document length bias.
PASSAGE_NGRAMS = 256

_MAX_SORT_ROWS = 10_000
_QUANTILE_ERROR = 0.001

# Word shape lookup table: uppercase maps to "A", digits to "0", lowercase and non-ASCII to "a". Other bytes are unchanged.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[128:] = ord("a")


def importance_resample(
    docs: DataFrame,
    target_ids: DataFrame,
    sample_size: int | None = None,
    tolerance: float = 0.25,
    max_examples: int = 20_000,
    seed: int = 0,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample ``sample_size`` documents that resemble those whose id is in ``target_ids``.

    The target model is fitted to at most ``max_examples`` target documents, and the raw model to all documents.
    ``sample_size`` defaults to the number of documents whose mean log ratio per n-gram is at least ``-tolerance``,
    so a clean corpus is fully retained and a noisy one shrinks by the fraction that is unlike the target.
    Adds ``log_weight``, ``sampling_key`` (the log weight plus Gumbel noise) and ``kept``.

    Texts that are null or have no words get a null weight and are never sampled. Without targets, all other texts
    have equal weight. The noise is derived from the id, text and ``seed``, so results are deterministic and
    duplicate rows are sampled as one document.
    """
    examples_df = Documents(docs, id_column, text_column).with_examples(
        target_ids, lit(True), max_examples
    )
    weighted_df = with_struct_fields(
        docs,
        struct(
            _log_weight(text_column, _fit_log_ratios(examples_df)).alias("log_weight")
        ),
    )
    row_hash = xxhash64(lit(seed), *key_columns(id_column, text_column))
    sampling_key = col("log_weight") - log(
        -log((shiftrightunsigned(row_hash, 12) + 0.5) / 2**52)
    )

    with scratch_space(docs.sparkSession) as save:
        keys_df = (
            weighted_df.select(row_hash, "log_weight", sampling_key)
            .toDF("draw", "log_weight", "key")
            .dropna()
            .distinct()
        )
        saved_keys = save(
            keys_df,
            acceptable=count_if(col("log_weight") >= -tolerance * PASSAGE_NGRAMS),
        )
        num_samples = (
            saved_keys.measured["acceptable"]
            if sample_size is None
            else min(sample_size, saved_keys.rows)
        )
        threshold = (
            kth_largest(saved_keys.frame, "key", num_samples, saved_keys.rows)
            if num_samples > 0
            else float("inf")
        )
    # The sampling key depends only on its row, so recomputing it is cheaper than shuffling the texts for a join.
    return weighted_df.withColumns(
        {
            "sampling_key": sampling_key,
            "kept": coalesce(sampling_key >= threshold, lit(False)),
        }
    )


def kth_largest(df: DataFrame, column_name: str, k: int, rows: int) -> float:
    """Return the exact ``k``-th largest of ``rows`` distinct values, without a full sort or shuffle.

    Each pass narrows the search to the range between two approximate quantiles, under 1% of the remaining values.
    """
    value = col(column_name)
    while rows > _MAX_SORT_ROWS:
        probabilities = np.clip(
            1 - k / rows + np.array([-2, 2]) * _QUANTILE_ERROR, 0, 1
        ).tolist()
        low, high = df.approxQuantile(column_name, probabilities, _QUANTILE_ERROR)
        num_above, rows = df.agg(
            count_if(value > high), count_if(value.between(low, high))
        ).first()
        df = df.filter(value.between(low, high))
        k = k - num_above
    return df.orderBy(value.desc()).limit(k).agg(F.min(value)).first()[0]


def _hash_ngrams(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """For each n-gram type, yield the hash bucket of the n-gram ending at each word. Bigrams never span two texts."""
    text_starts = words.offsets[:-1][words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    # A shape is built from a word's first, second and last bytes. Consecutive repeats of a word get a special shape.
    vocab_bytes, offsets = get_bytes_and_offsets(words.vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    byte_shapes = [
        _BYTE_SHAPES[vocab_bytes[pos]]
        for pos in (first, np.minimum(first + 1, last), last)
    ]
    hashes = words.hashes()
    shapes = (mix64(mix64(byte_shapes[0]) + byte_shapes[1]) + byte_shapes[2])[
        words.codes
    ]
    shapes[hashes == lag(hashes)] = 1
    for tokens in (hashes, shapes):
        for ngrams in (tokens, mix64(lag(tokens)) + tokens):
            yield (mix64(ngrams) & np.uint64(NUM_HASH_BUCKETS - 1)).view(np.int64)


def _fit_log_ratios(examples_df: DataFrame) -> np.ndarray:
    """Return the log probability ratio of labelled (target) texts to all texts, per n-gram type and hash bucket."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros(
            (2, NUM_NGRAM_TYPES, NUM_HASH_BUCKETS), np.int64
        )
        for batch in iter_text_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            is_target = np.repeat(
                batch["label"].is_valid().to_numpy(zero_copy_only=False), words.counts
            )
            for ngram_type, buckets in enumerate(_hash_ngrams(words)):
                raw_counts[ngram_type] += np.bincount(
                    buckets, minlength=NUM_HASH_BUCKETS
                )
                target_counts[ngram_type] += np.bincount(
                    buckets[is_target], minlength=NUM_HASH_BUCKETS
                )
        indices = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "cell": indices,
                "raw": raw_counts.ravel()[indices],
                "target": target_counts.ravel()[indices],
            }
        )

    counts_df = examples_df.select("text", "label").mapInArrow(
        count_ngrams, "cell bigint, raw bigint, target bigint"
    )
    raw_counts, target_counts = np.zeros((2, NUM_NGRAM_TYPES, NUM_HASH_BUCKETS))
    for index, raw_count, target_count in (
        counts_df.groupBy("cell").agg(F.sum("raw"), F.sum("target")).collect()
    ):
        raw_counts.flat[index], target_counts.flat[index] = raw_count, target_count
    raw_probs = (raw_counts + 1 / NUM_HASH_BUCKETS) / (
        raw_counts.sum(axis=1, keepdims=True) + 1
    )
    target_probs = (target_counts + PRIOR_WORDS * raw_probs) / (
        target_counts.sum(axis=1, keepdims=True) + PRIOR_WORDS
    )
    return np.log(target_probs / raw_probs)


def _log_weight(text_column: str, log_ratios: np.ndarray) -> Column:
    """Return the log importance weight of each text, or null if it has no words."""

    def compute_log_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_string_chunks(batches):
            words = TokenizedTexts.of(texts)
            word_log_ratios = sum(
                ratios[buckets]
                for ratios, buckets in zip(log_ratios, _hash_ngrams(words), strict=True)
            )
            means = np.bincount(words.owners(), word_log_ratios, len(texts)) / (
                NUM_NGRAM_TYPES * np.maximum(words.counts, 1)
            )
            yield pa.array(means * PASSAGE_NGRAMS, mask=words.counts == 0)

    return arrow_udf(compute_log_weights, "double")(null_to_empty(text_column))
