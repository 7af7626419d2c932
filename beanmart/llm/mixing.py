"""Mix sources to target weights, interleaved so that any range of the training order roughly matches those weights.

Each source's documents are shuffled once per epoch and split into blocks with a fixed word count. The training order
is a sequence of slots, one per block. Slot ``n`` maps to the point ``n / golden ratio`` modulo 1 and is assigned to
the source whose cumulative weight interval contains that point; a source's ``k``-th slot holds its ``k``-th block.
The golden ratio is approximated by a fraction over the slot count, so each source gets exactly one slot per block.

The mix is built from Spark expressions. No source is sorted in a single task, and the number of sources is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from beanmart.llm.documents import DOC_KEY_COLUMNS, key_columns, original_id
from beanmart.llm.expressions import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    find_all,
    bind_once,
    null_to_empty,
    int_divide,
)
from beanmart.operators.joins import broadcast_if_small, weigh
from beanmart.operators.ordering import with_running_aggregates
from beanmart.runtime import checkpoint, scratch_table

GOLDEN_RATIO = (1 + math.sqrt(5)) / 2

_SPAN_COLUMNS = ["slot", "offset", "source", "epoch", "first_word", "n_words"]


@dataclass(frozen=True)
class Mixture:
    """The result of mixing sources. Its DataFrames derive from the same schedule, so they are mutually consistent."""

    _texts: DataFrame
    _entries: DataFrame
    _spans: DataFrame

    def schedule(self) -> DataFrame:
        """Return the training schedule, whose order is defined by ``slot`` and then word ``offset`` within the slot.

        Each row is a span of ``n_words`` from ``first_word`` (zero-based) of ``doc_id``, in an ``epoch`` of its ``source``.
        """
        return self._spans.select(original_id("id").alias("doc_id"), *_SPAN_COLUMNS)

    def pieces(self) -> DataFrame:
        """Return the ``schedule`` with each span's ``text``. Splitting a document is lossless, including whitespace."""

        def slice_spans(words: Column) -> Column:
            def add_span_text(span: Column) -> Column:
                span_text = array_join(
                    F.slice(
                        words,
                        span["first_word"].cast("int") + 1,
                        span["n_words"].cast("int"),
                    ),
                    "",
                )
                return span.withField("text", coalesce(span_text, "text"))

            return transform("spans", add_span_text)

        doc_spans = self._spans.groupBy(*DOC_KEY_COLUMNS, "entry").agg(
            collect_list(struct(*_SPAN_COLUMNS)).alias("spans"),
            bool_or(col("n_words") < col("size")).alias("is_cut"),
        )
        words_if_split = when(
            col("is_cut"),
            find_all(
                col("text"), f"[{WHITESPACE_CHARS}]*{WORD_PATTERN}[{WHITESPACE_CHARS}]*"
            ),
        )
        joined = doc_spans.join(
            self._texts.dropDuplicates(DOC_KEY_COLUMNS), DOC_KEY_COLUMNS
        )
        return joined.select(
            original_id("id").alias("doc_id"),
            inline(bind_once(words_if_split, slice_spans)),
        )

    def usage(self) -> DataFrame:
        """Return word usage for each input row.

        The columns are ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` and ``source``.
        """
        sampled_counts = self._spans.groupBy("entry").agg(
            F.sum("n_words").alias("taken")
        )
        return self._entries.join(sampled_counts, "entry", "left").select(
            original_id("id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Sample ``budget`` times the word count of ``docs`` in the proportions of ``weights`` (``source``, ``weight``).

    A source's target is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by
    weight. Targets are rounded to the nearest word, so one document per source may be truncated. The result is
    deterministic for a given input and ``seed``, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and multiple weights for
    one source are summed. Text that is null or has no words has size 0 and is never sampled. Duplicate rows are
    treated as separate entries.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "the budget can't be negative, and max_epochs and block_words must be at least 1"
        )
    doc_key = key_columns(id_column, text_column)
    text = col(text_column).cast("string")
    word_count = regexp_count(null_to_empty(text_column), lit(WORD_PATTERN)).cast(
        "bigint"
    )
    source = col(source_column).cast("string")
    indexed_docs = docs.select(
        monotonically_increasing_id().alias("entry"),
        *doc_key,
        source.alias("source"),
        word_count.alias("size"),
    )
    doc_sizes = scratch_table(indexed_docs).frame

    plan = weigh(
        _plan_blocks(
            _compute_targets(doc_sizes, weights, budget, max_epochs), block_words
        )
    )
    sources = broadcast_if_small(plan).withColumnRenamed("source", "planned")
    entries = doc_sizes.join(sources, col("source").eqNullSafe(col("planned"))).drop(
        "planned"
    )
    # Force a sort-merge join: slots grow with the corpus but compress so well that Spark would try to broadcast them.
    slots = _assign_slots(plan.frame).hint("merge")
    spans = _split_into_blocks(entries, block_words, seed).join(
        slots, ["source_number", "block"]
    )
    return Mixture(docs.select(*doc_key, text.alias("text")), entries, spans)


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, ordered by code point with nulls last."""
    sources = checkpoint(
        docs.select(col(source_column).cast("string").alias("source")).distinct()
    )
    numbered = with_running_aggregates(sources, _source_order(), {"number": lit(1)})
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def golden_ratio_stride(num_slots: int) -> int:
    """Return a low-discrepancy stride that is near ``num_slots / GOLDEN_RATIO`` and coprime with ``num_slots``.

    Minimises the sum of the continued fraction terms of ``stride / num_slots``, which bounds the discrepancy.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots / GOLDEN_RATIO)
    candidates = range(max(ideal - 200, 1), min(ideal + 200, num_slots) + 1)
    coprime_strides = (
        stride for stride in candidates if math.gcd(stride, num_slots) == 1
    )
    return min(
        coprime_strides,
        key=lambda stride: (sum_continued_fraction_terms(stride), abs(stride - ideal)),
    )


def _source_order() -> list[Column]:
    return [isnull("source"), null_to_empty("source")]


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return the row count (``entries``), word count (``source_size``) and word ``target`` of each ``source``."""
    totals = doc_sizes.groupBy("source").agg(
        count("*").alias("entries"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(
        col("source").cast("string").alias("weighted")
    ).agg(F.sum("weight").alias("weight"))
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    capacity = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    joined = totals.join(
        source_weights, col("source").eqNullSafe(col("weighted")), "left"
    )
    sources = checkpoint(
        joined.select(
            *totals.columns, weight.alias("weight"), capacity.alias("ceiling")
        ),
        words=F.sum("source_size"),
        ceilings=F.sum("ceiling"),
    )

    # Water-filling: the top k sources by capacity per unit weight share the budget left once the others are capped.
    # The correct k is the one that maximises words per unit weight.
    total_words, total_capacity = (
        sources.measured[name] or 0 for name in ("words", "ceilings")
    )
    sort_keys = [-col("ceiling") / col("weight"), *_source_order()]
    sums = {"sharing_weight": col("weight"), "sharing_ceilings": col("ceiling")}
    running_totals = with_running_aggregates(
        sources.derive(sources.frame.filter("weight > 0")), sort_keys, sums
    )
    remaining_budget = budget * total_words - (total_capacity - col("sharing_ceilings"))
    words_per_weight = (
        running_totals.agg(F.max(remaining_budget / col("sharing_weight"))).first()[0]
        or 0.0
    )
    return sources.frame.select(
        *totals.columns,
        least(col("weight") * words_per_weight, "ceiling").alias("target"),
    )


def _plan_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, block count (``blocks``) and inclusive running total (``blocks_so_far``)."""
    quota = F.round("target").cast("bigint")
    plan = targets.withColumns(
        {"quota": quota, "blocks": int_divide(quota + block_words - 1, block_words)}
    )
    sums = {"source_number": lit(1), "blocks_so_far": col("blocks")}
    return with_running_aggregates(checkpoint(plan), _source_order(), sums)


def _split_into_blocks(entries: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's shuffled documents up to its quota and split them into spans at ``block`` boundaries."""
    epochs = sequence(
        lit(0), int_divide(col("quota") - 1, col("source_size")).cast("int")
    )
    shuffle_hash = xxhash64(lit(seed), "epoch", *DOC_KEY_COLUMNS)
    num_shards = ceil(sqrt("entries"))
    epoch_entries = entries.filter("size > 0 AND quota > 0").withColumn(
        "epoch", explode(epochs)
    )
    shuffled = epoch_entries.withColumns(
        {
            "draw": shuffle_hash,
            "shard": col("epoch") * num_shards + pmod(shuffle_hash, num_shards),
        }
    )
    packed = _with_prefix_sum(
        shuffled, col("size"), ["draw", *DOC_KEY_COLUMNS, "entry"], "start"
    ).filter("start < quota")

    start = col("start")
    end = least(col("start") + col("size"), "quota")
    blocks = sequence(int_divide(start, block_words), int_divide(end - 1, block_words))
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    span_columns = {
        "offset": span_start - block_start,
        "first_word": span_start - start,
        "n_words": least(end, block_start + block_words) - span_start,
    }
    return packed.withColumn("block", explode(blocks)).withColumns(span_columns)


def _assign_slots(plan: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source.

    Slot ``n`` maps to the point ``n * stride`` modulo the slot count, and each source owns the points in
    ``[blocks_so_far - blocks, blocks_so_far)``. Mapping points to slots with the stride's modular inverse avoids a
    range join.
    """
    num_slots = plan.agg(F.max("blocks_so_far")).first()[0] or 1
    inverse_stride = pow(golden_ratio_stride(num_slots), -1, num_slots)
    sqrt_blocks = ceil(sqrt("blocks"))
    end = col("blocks_so_far")
    ranges = plan.filter("blocks > 0").withColumn(
        "first", explode(sequence(end - col("blocks"), end - 1, sqrt_blocks))
    )
    points = sequence("first", least(col("first") + sqrt_blocks, end) - 1)
    slot = (
        col("point").cast("decimal(19,0)")
        * lit(inverse_stride).cast("decimal(18,0)")
        % num_slots
    ).cast("bigint")
    # A few range rows explode into many points, so repartition explicitly to stop AQE from coalescing partitions.
    repartitioned = ranges.repartition(
        plan.sparkSession.sparkContext.defaultParallelism, "first"
    )
    exploded = repartitioned.withColumn("point", explode(points))
    sharded = exploded.select(
        "source_number",
        slot.alias("slot"),
        floor(slot / num_slots * sqrt_blocks).alias("shard"),
    )
    return _with_prefix_sum(sharded, lit(1), ["slot"], "block").drop("shard")


def _with_prefix_sum(
    df: DataFrame, value: Column, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each source, ordered by ``shard`` and then ``order_by``.

    A source with ``n`` rows has about ``sqrt(n)`` shards, so partitions of both windows stay at about ``sqrt(n)`` rows.
    """
    shard_keys = ["source_number", "shard"]
    shard_totals = df.groupBy(*shard_keys).agg(F.sum(value).alias("total"))
    shard_offset = F.sum("total").over(
        Window.partitionBy("source_number").orderBy("shard")
    ) - col("total")
    shard_window = (
        Window.partitionBy(*shard_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = df.join(
        shard_totals.select(*shard_keys, shard_offset.alias(output_column)).hint(
            "merge"
        ),
        shard_keys,
    )
    return joined.withColumn(
        output_column, col(output_column) + F.sum(value).over(shard_window) - value
    )
