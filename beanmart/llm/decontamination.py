"""Detect benchmark contamination in documents, including copies with changed numbers, names or units.

Texts are tokenized, and numbers, names and units are replaced with typed placeholders. Sliding windows over these
templates are hashed and joined. The matches for one item at one offset form an alignment, which maps each of the
item's placeholder values to one of the document's. In a re-parameterised copy that mapping is one-to-one: for
example, every "Tom" in the item becomes "Ana" in the copy. Implemented entirely with native Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    initcap,
    inline,
    least,
    lit,
    lower,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from beanmart.llm.documents import DOC_KEY_COLUMNS, Documents
from beanmart.llm.expressions import find_all, null_to_empty
from beanmart.llm.word_lists import NUMBER_WORDS, SENTENCE_OPENERS, STOP_WORDS, UNITS
from beanmart.runtime import scratch_space, scratch_table

TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+"

# Placeholder codes used in templates. Every other token is encoded as its 64-bit hash.
NUMBER, NAME, UNIT = 1, 2, 3

# Maximum number of 64-bit words (one per row) in the broadcast Bloom filter, regardless of benchmark size.
BLOOM_FILTER_WORDS = 2**20

_ITEM_COLUMNS = ["item_id", "item_variant", "item_tokens"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag documents that match at least ``min_tokens`` tokens of a ``benchmark`` item (``item_id``, ``text``).

    An item token is matched if it falls in a matching window of ``window`` tokens, ignoring case and punctuation.
    A window with changed placeholder values counts only if its alignment is consistent: the number of distinct
    values on each side must be at least ``min_consistency`` times the number of distinct value pairs. Items shorter
    than ``min_tokens`` must match in full. Adds ``contaminated``, the sorted ``item_ids``, ``matched_tokens`` for
    the best-matching item, and ``reparameterised`` (whether a match included changed placeholder values).

    Null or empty texts, texts or items shorter than one window, and an empty benchmark produce no matches.
    Duplicate items count once. An item with a null id still flags documents, but is omitted from ``item_ids``.
    """
    if window < 1:
        raise ValueError("a window needs at least one token")
    documents = Documents(docs, id_column, text_column)
    with scratch_space(docs.sparkSession) as save:
        index_df = save(_build_benchmark_index(benchmark, window)).frame
        matches_df = _apply_bloom_filter(
            _build_token_windows(documents.texts, window), index_df
        ).join(index_df, "key")
        contaminated_df = scratch_table(
            _find_contaminated_docs(
                _find_aligned_positions(matches_df, min_consistency), min_tokens
            )
        ).frame
    result_columns = {
        "contaminated": col("matched_tokens").isNotNull(),
        "item_ids": coalesce("item_ids", array()),
        "matched_tokens": coalesce("matched_tokens", lit(0)),
        "reparameterised": coalesce("reparameterised", lit(False)),
    }
    return documents.with_results(contaminated_df, result_columns)


def _template_token(token: Column, value: Column) -> Column:
    """Encode ``token`` as a placeholder code or as the hash of its lowercase form, ``value``.

    A token counts as a name only if it is mixed case and is not a stop word or common sentence opener.
    """
    is_name = (
        (token != value)
        & ~value.isin(*sorted(STOP_WORDS | SENTENCE_OPENERS))
        & (token != upper(token))
    )
    return (
        when(
            ((value >= "0") & (value < ":")) | value.isin(*sorted(NUMBER_WORDS)), NUMBER
        )
        .when(value.isin(*sorted(UNITS)), UNIT)
        .when(is_name, NAME)
        .otherwise(xxhash64(value))
    )


def _is_placeholder(template_token: Column) -> Column:
    return template_token.between(NUMBER, UNIT)


def _build_token_windows(texts_df: DataFrame, window: int) -> DataFrame:
    """Explode ``text`` into one row per window, with start position ``at``, join ``key``, ``values`` and ``template``.

    Windows that are mostly placeholders, as in numeric tables, are keyed by their values to avoid false positives.
    """
    passthrough_columns = [name for name in texts_df.columns if name != "text"]
    tokenized_df = (
        texts_df.select(
            *passthrough_columns,
            find_all(null_to_empty("text"), TOKEN_PATTERN).alias("tokens"),
        )
        .withColumn("values", transform("tokens", lambda token: lower(token)))
        .select(
            *passthrough_columns,
            "values",
            zip_with("tokens", "values", _template_token).alias("template"),
        )
    )
    last_start = size("values") - window
    start = col("at")
    template, values = (
        [get(name, start + i) for i in range(window)] for name in ("template", "values")
    )
    num_placeholders = sum(_is_placeholder(token).cast("int") for token in template)
    return tokenized_df.withColumn(
        "at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    ).select(
        *passthrough_columns,
        start,
        when(num_placeholders * 2 <= window, xxhash64(*template))
        .otherwise(xxhash64(*values))
        .alias("key"),
        F.slice("values", start + 1, window).alias("values"),
        F.slice("template", start + 1, window).alias("template"),
    )


def _build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct token windows of all benchmark items.

    Name detection depends on case, so lowercase, uppercase and title case variants are indexed too.
    """
    text = col("text").cast("string")
    items_df = benchmark.select(
        "item_id",
        xxhash64(text).alias("item_variant"),
        size(find_all(text, TOKEN_PATTERN)).alias("item_tokens"),
        explode(array(text, lower(text), upper(text), initcap(text))).alias("text"),
    )
    windows_df = _build_token_windows(items_df, window).withColumnsRenamed(
        {"at": "item_at", "values": "item_values"}
    )
    return windows_df.drop("template").distinct()


def _apply_bloom_filter(windows_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Prefilter with a bounded-size Bloom filter, so only windows whose key may be in the index are shuffled."""
    word_index = pmod("key", lit(BLOOM_FILTER_WORDS))
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright("key", shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    ]
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter_df = index_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == col("sieve_word")) & (
        mask.bitwiseAND(col("sieve_bits")) == mask
    )
    return windows_df.join(broadcast(bloom_filter_df), might_contain).drop(
        "sieve_word", "sieve_bits"
    )


def _find_aligned_positions(matches_df: DataFrame, min_consistency: float) -> DataFrame:
    """Return each alignment's matched item tokens, with their ``position`` and an ``is_changed`` flag.

    Inconsistent alignments contribute only the tokens in windows that match verbatim.
    """

    def build_token_struct(value: Column, i: Column) -> Column:
        return struct(
            (col("item_at") + i).alias("position"),
            _is_placeholder(get("template", i)).alias("is_slot"),
            struct(get("item_values", i).alias("original"), value.alias("found")).alias(
                "pair"
            ),
            (col("values") == col("item_values")).alias("in_verbatim_window"),
        )

    offset = (col("at") - col("item_at")).alias("offset")
    tokens_df = matches_df.select(
        *DOC_KEY_COLUMNS,
        *_ITEM_COLUMNS,
        offset,
        explode(transform("values", build_token_struct)).alias("token"),
    )
    alignments_df = tokens_df.groupBy(*DOC_KEY_COLUMNS, *_ITEM_COLUMNS, "offset").agg(
        collect_set("token").alias("tokens"),
        collect_set(when(col("token.is_slot"), col("token.pair"))).alias("pairs"),
    )
    min_distinct_values = least(
        *(size(array_distinct(f"pairs.{side}")) for side in ("original", "found"))
    )
    is_consistent = min_distinct_values >= size("pairs") * min_consistency
    verbatim_tokens = F.filter("tokens", lambda token: token["in_verbatim_window"])
    positions_df = alignments_df.select(
        *DOC_KEY_COLUMNS,
        *_ITEM_COLUMNS,
        inline(when(is_consistent, col("tokens")).otherwise(verbatim_tokens)),
    )
    return positions_df.withColumn(
        "is_changed", col("pair.original") != col("pair.found")
    )


def _find_contaminated_docs(positions_df: DataFrame, min_tokens: int) -> DataFrame:
    """Aggregate matched positions into one row per contaminated document."""
    item_matches_df = positions_df.groupBy(*DOC_KEY_COLUMNS, *_ITEM_COLUMNS).agg(
        size(collect_set("position")).alias("held"),
        bool_or("is_changed").alias("is_changed"),
    )
    leaked_items_df = item_matches_df.filter(
        col("held") >= least("item_tokens", lit(min_tokens))
    )
    return leaked_items_df.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("held").alias("matched_tokens"),
        bool_or("is_changed").alias("reparameterised"),
    )
