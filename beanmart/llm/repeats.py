"""Exact substring deduplication across a corpus, using suffix arrays and longest previous factors.

A single suffix array would be many times the size of the corpus, so it is built per bucket, and only for buckets
that may contain duplicates:

1. Bucket each suffix by its anchor, which is shared by all suffixes with the same first ``min_bytes`` bytes.
   Consecutive suffixes in a bucket are shuffled as one block, without their text.
2. Drop buckets whose anchor occurs only once, since they contain no duplicates. Deduplicate identical blocks,
   keeping the first.
3. For buckets that still contain distinct blocks, fetch the bytes and sort the suffixes. A suffix whose longest
   previous factor is at least ``min_bytes`` starts a duplicate of an earlier substring.
4. If a bucket is too large for one task, repeat these steps on its blocks with longer anchors to split it. In the
   worst case the anchor grows to the match length, and each bucket then deduplicates to a single block.

Suffixes are not sampled, so the spans are byte-exact. Blocks are considered identical if two 64-bit hashes match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    sort_array,
    struct,
)

from beanmart.functions.cells import evaluate_once
from beanmart.llm.batches import chunk_bounds, get_bytes_and_offsets, iter_text_batches
from beanmart.llm.documents import DOC_KEY_COLUMNS, Documents
from beanmart.llm.expressions import bind_once, with_struct_fields
from beanmart.llm.suffixes import (
    BLOCK_COLUMNS,
    split_suffix_blocks,
    longest_previous_factors,
    sort_suffixes,
)
from beanmart.operators.joins import splittable_key
from beanmart.operators.reshape import union_by_name
from beanmart.runtime import Save, scratch_space, scratch_table

# Maximum size of a bucket sorted in a single task, with each suffix truncated to ``min_bytes``.
MAX_BUCKET_BYTES = 32 * 2**20

# Small buckets are sorted together in batches of up to this size, chosen to fit the CPU cache.
_SORT_BYTES = 2**20

# Each additional pass over oversized buckets divides the number of candidate anchors per suffix by this factor.
_NARROWING_FACTOR = 15

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]
_RUN_COLUMNS = [*_POSITION_COLUMNS, "suffixes"]
_EXCERPT_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "origin"]
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    keep_first: bool = True,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs at an earlier position.

    Positions are ordered by document id, then offset. If ``keep_first`` is false, the first occurrence is removed
    too. Matches may overlap and may occur within one document, but never cross document boundaries. Adds:

    - ``removed_spans``: the maximal removed ranges as byte offsets, ``start`` inclusive and ``end`` exclusive;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes decoded as text, dropping characters split by a span boundary.

    Null or short texts have no spans; a null text yields empty ``kept_bytes`` and a null ``kept_text``. Rows with
    the same id and text are duplicates of each other, but neither counts as earlier. ``max_bucket_bytes`` affects
    only the execution plan, not the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    documents = Documents(docs, id_column, text_column)
    # Spark would prune a plain literal from the grouping keys but not the later join keys, shuffling the texts twice.
    origin = evaluate_once(lit(0).cast("bigint"))
    texts = documents.texts.withColumns(
        {"origin": origin, "text": col("text").cast("binary")}
    )
    with scratch_space(docs.sparkSession) as save:
        runs = union_by_name(
            _find_repeated_runs(texts, min_bytes, keep_first, max_bucket_bytes, save)
        )
        spans = scratch_table(_merge_runs_into_spans(runs, min_bytes)).frame
    with_spans = documents.with_results(
        spans, {"removed_spans": coalesce("spans", array().cast(_SPANS_SCHEMA))}
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "struct<kept_bytes: binary, kept_text: string>"
    )
    return with_struct_fields(
        with_spans,
        remove_spans_udf(
            col(text_column).cast("string").cast("binary"), "removed_spans"
        ),
    )


def _find_repeated_runs(
    excerpts: DataFrame,
    min_bytes: int,
    keep_first: bool,
    max_bucket_bytes: int,
    save: Save,
) -> Iterator[DataFrame]:
    """Yield runs of consecutive ``suffixes`` from ``start`` whose first ``min_bytes`` bytes are duplicated.

    An excerpt is the ``text`` at offset ``origin`` of a document: the whole document on the first pass, and a single
    block on later passes.
    """
    num_candidates = min_bytes // 2 + 1
    while True:
        all_blocks = save(_build_blocks(excerpts, min_bytes, num_candidates)).frame
        yield all_blocks.filter("copies = 0" if keep_first else "copies != 1").select(
            *_RUN_COLUMNS
        )

        blocks = all_blocks.filter("copies > 0").drop("copies")
        shared_bucket_blocks = save(
            blocks.join(_find_repeated_anchors(blocks), "anchor", "left_semi")
        ).frame
        distinct_blocks, duplicate_runs = _deduplicate_blocks(
            shared_bucket_blocks, keep_first, save
        )
        yield duplicate_runs

        is_oversized = (col("bucket_suffixes") * min_bytes > max_bucket_bytes) & lit(
            num_candidates > 1
        )
        unresolved = distinct_blocks.join(
            _find_repeated_anchors(distinct_blocks), "anchor"
        ).withColumn("is_crowded", is_oversized)
        with_bytes = save(
            _with_block_bytes(unresolved, excerpts, min_bytes),
            crowded=count_if("is_crowded"),
        )
        yield _find_runs_in_buckets(
            with_bytes.frame.filter(~col("is_crowded")), min_bytes, keep_first
        )
        if not with_bytes.measured["crowded"]:
            return
        excerpts = (
            with_bytes.frame.filter("is_crowded")
            .select(*_POSITION_COLUMNS, "bytes")
            .toDF(*_EXCERPT_KEY_COLUMNS, "text")
        )
        num_candidates = max(num_candidates // _NARROWING_FACTOR, 1)


def _bigint_schema(names: list[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _build_blocks(
    excerpts: DataFrame, min_bytes: int, num_candidates: int
) -> DataFrame:
    """Split excerpts into suffix blocks, combining duplicates map-side with ``_combine_local_duplicates``."""

    def split_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_batches(batches):
            batch = chunk.sort_by(
                [(name, "ascending") for name in _EXCERPT_KEY_COLUMNS]
            )
            texts = enumerate(batch["text"].to_pylist())
            if row_blocks := [
                (row, blocks)
                for row, text in texts
                for blocks in split_suffix_blocks(
                    text or b"", min_bytes, num_candidates
                )
            ]:
                rows, matrices = zip(*row_blocks, strict=True)
                row_indices = np.repeat(rows, [matrix.shape[1] for matrix in matrices])
                blocks = {
                    name: batch[name].to_numpy()[row_indices]
                    for name in _EXCERPT_KEY_COLUMNS
                }
                blocks |= dict(
                    zip(BLOCK_COLUMNS, np.concatenate(matrices, axis=1), strict=True)
                )
                yield _combine_local_duplicates(
                    blocks | {"start": blocks["origin"] + blocks["start"]}
                )

    return excerpts.mapInArrow(
        split_excerpts,
        _bigint_schema([*_EXCERPT_KEY_COLUMNS, *BLOCK_COLUMNS, "copies"]),
    )


def _combine_local_duplicates(blocks: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Set ``copies`` to the occurrence count for the first of each group of identical blocks, and to 0 for later ones.

    Blocks must be in corpus order. Later duplicates are not compared again, so adjacent ones are merged into one run.
    """

    def columns_match(names: list[str], other_indices: np.ndarray) -> np.ndarray:
        return np.all(
            [blocks[name] == blocks[name][other_indices] for name in names], axis=0
        )

    indices = np.arange(len(blocks["digest"]))
    _, first_indices, groups = np.unique(
        blocks["digest"], return_index=True, return_inverse=True
    )
    is_duplicate = columns_match(["anchor"], first_indices[groups]) & ~columns_match(
        _POSITION_COLUMNS, first_indices[groups]
    )
    copies = np.bincount(
        np.where(is_duplicate, first_indices[groups], indices), minlength=len(indices)
    )
    is_adjacent = columns_match(DOC_KEY_COLUMNS, indices - 1) & (
        blocks["start"] == (blocks["start"] + blocks["suffixes"])[indices - 1]
    )
    run_starts = np.flatnonzero(
        ~(is_duplicate & is_duplicate[indices - 1] & is_adjacent)
    )
    runs = {
        "suffixes": np.add.reduceat(blocks["suffixes"], run_starts),
        "copies": copies[run_starts],
    }
    return pa.record_batch(
        {name: values[run_starts] for name, values in blocks.items()} | runs
    )


def _find_repeated_anchors(blocks: DataFrame) -> DataFrame:
    """Return the anchors that occur more than once, with each bucket's suffix count (``bucket_suffixes``)."""
    totals = blocks.groupBy("anchor").agg(
        F.sum("anchor_count").alias("times"), F.sum("suffixes").alias("total")
    )
    return totals.filter("times > 1").select(
        splittable_key("anchor", "anchor"), col("total").alias("bucket_suffixes")
    )


def _deduplicate_blocks(
    blocks: DataFrame, keep_first: bool, save: Save
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct block, and the runs to remove as whole-block duplicates."""
    first_block = F.min(struct(*_RUN_COLUMNS, "origin", "anchor_count")).alias("first")
    grouped = blocks.groupBy("anchor", "digest").agg(
        first_block, count("*").alias("copies")
    )
    distinct_blocks = save(grouped.select("anchor", "first.*", "copies")).frame
    retained = distinct_blocks if keep_first else distinct_blocks.filter("copies = 1")
    return distinct_blocks, blocks.select(*_RUN_COLUMNS).join(
        retained.select(*_POSITION_COLUMNS), _POSITION_COLUMNS, "left_anti"
    )


def _with_block_bytes(
    blocks: DataFrame, excerpts: DataFrame, min_bytes: int
) -> DataFrame:
    """Add each block's ``bytes``, reading each excerpt once for all its blocks."""
    fields = ["anchor", "start", "suffixes", "is_crowded"]

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            rows = np.repeat(
                np.arange(len(batch)), batch["blocks"].value_lengths().to_numpy()
            )
            flat_blocks, texts = batch["blocks"].flatten(), batch["text"].to_pylist()
            starts = (
                flat_blocks.field("start").to_numpy() - batch["origin"].to_numpy()[rows]
            )
            ranges = zip(
                rows,
                starts,
                starts + flat_blocks.field("suffixes").to_numpy() + min_bytes - 1,
                strict=True,
            )
            block_bytes = pa.array(
                [texts[row][start:end] for row, start, end in ranges], pa.binary()
            )
            columns = [
                *batch.select(DOC_KEY_COLUMNS).take(rows).columns,
                *flat_blocks.flatten(),
                block_bytes,
            ]
            yield pa.record_batch(columns, [*DOC_KEY_COLUMNS, *fields, "bytes"])

    blocks_by_excerpt = blocks.groupBy(*_EXCERPT_KEY_COLUMNS).agg(
        collect_list(struct(*fields)).alias("blocks")
    )
    schema = f"{_bigint_schema([*DOC_KEY_COLUMNS, *fields[:-1]])}, is_crowded boolean, bytes binary"
    return (
        excerpts.dropDuplicates(_EXCERPT_KEY_COLUMNS)
        .join(blocks_by_excerpt, _EXCERPT_KEY_COLUMNS)
        .mapInArrow(extract_bytes, schema)
    )


def _find_runs_in_buckets(
    blocks: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Find the repeated runs within each bucket. Every bucket must be small enough for a single task."""

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(
                batch["suffixes"].to_numpy() * min_bytes, _SORT_BYTES
            ):
                yield _find_runs(
                    batch["blocks"][start:end].flatten(), min_bytes, keep_first
                )

    sorted_blocks = sort_array(collect_list(struct(*_POSITION_COLUMNS, "bytes")))
    buckets = blocks.groupBy("anchor").agg(
        sorted_blocks.alias("blocks"), F.sum("suffixes").alias("suffixes")
    )
    return buckets.mapInArrow(search_buckets, _bigint_schema(_RUN_COLUMNS))


def _find_runs(
    blocks: pa.StructArray, min_bytes: int, keep_first: bool
) -> pa.RecordBatch:
    """Find runs of suffixes with a match of ``min_bytes`` bytes within ``blocks``, which must be in corpus order."""
    text, offsets = get_bytes_and_offsets(blocks.field("bytes"))
    block_indices = np.repeat(np.arange(len(blocks)), np.diff(offsets))
    positions = np.flatnonzero(
        np.arange(len(text)) + min_bytes <= offsets[block_indices + 1]
    )
    suffix_array, common_prefixes = sort_suffixes(text, positions, min_bytes)
    factors = longest_previous_factors(suffix_array, common_prefixes)
    if not keep_first:
        # Negating the positions makes the same search find matches at later positions.
        factors = np.maximum(
            factors, longest_previous_factors(-suffix_array, common_prefixes)
        )

    match_positions = np.sort(suffix_array[factors == min_bytes])
    run_starts = np.flatnonzero(
        np.diff(match_positions + block_indices[match_positions], prepend=-2) > 1
    )
    rows = block_indices[match_positions[run_starts]]
    doc_id, variant, start = (
        blocks.field(name).to_numpy()[rows] for name in _POSITION_COLUMNS
    )
    run_lengths = np.diff(run_starts, append=len(match_positions))
    return pa.record_batch(
        [
            doc_id,
            variant,
            start + match_positions[run_starts] - offsets[rows],
            run_lengths,
        ],
        _RUN_COLUMNS,
    )


def _merge_runs_into_spans(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Merge the byte ranges covered by each document's runs into maximal ``spans``."""

    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        span_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        span_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return arrays_zip(span_starts, span_ends).cast(_SPANS_SCHEMA)

    bounds = runs.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list(col("start") + col("suffixes") + min_bytes - 1)).alias(
            "ends"
        ),
    )
    return bounds.select(
        *DOC_KEY_COLUMNS,
        bind_once(struct("starts", "ends"), merge_intervals).alias("spans"),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept_bytes, kept_texts = [], []
    for text, removed_spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        bounds = [
            0,
            *(
                offset
                for span in removed_spans
                for offset in (span["start"], span["end"])
            ),
            None,
        ]
        segments = [
            (text or b"")[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        kept_bytes.append(b"".join(segments))
        kept_texts.append(
            None
            if text is None
            else "".join(segment.decode(errors="ignore") for segment in segments)
        )
    columns = [pa.array(kept_bytes, pa.binary()), pa.array(kept_texts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["kept_bytes", "kept_text"])
