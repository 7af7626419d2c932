"""Queries that run each operator on a full table with production settings. Each takes a SparkSession and a folder.

The folder contains these Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of the documents, ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from beanmart.llm.decontamination import find_contamination
from beanmart.llm.expressions import null_to_empty
from beanmart.llm.html_extraction import extract_main_text
from beanmart.llm.licenses import scan_licenses
from beanmart.llm.mixing import Mixture, cycled_weights, mix_sources
from beanmart.llm.near_duplicates import near_duplicates
from beanmart.llm.quality_rules import apply_rules
from beanmart.llm.repeats import remove_repeats
from beanmart.llm.resampling import importance_resample
from beanmart.llm.tables import read_high_quality_ids, read_table, read_text_table
from beanmart.llm.toxicity import fit_toxicity, score_toxicity


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licenses, their most restrictive category, and the supporting sentence ids."""
    scanned = scan_licenses(read_text_table(spark, folder, "documents"))
    return scanned.select(
        "doc_id", "licenses", "license_category", "sentence_ids", "unmatched_ids"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    flagged = find_contamination(
        read_text_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "item_ids", "matched_tokens", "reparameterised"
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log importance weight against the high-quality examples, and whether it is sampled."""
    resampled = importance_resample(
        read_text_table(spark, folder, "documents"),
        read_high_quality_ids(spark, folder),
    )
    return resampled.select("doc_id", "log_weight", "sampling_key", "kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.85."""
    grouped = near_duplicates(
        read_text_table(spark, folder, "documents"), threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all copies of repeated 400-byte substrings and return each document's removal stats and remaining text."""
    cleaned = remove_repeats(
        read_text_table(spark, folder, "documents"), min_bytes=400, keep_first=False
    )
    num_bytes = octet_length(null_to_empty("text")).cast("bigint")
    return cleaned.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        (size("removed_spans") > 0).alias("has_repeats"),
        "kept_text",
    )


def standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with a budget of 1.5x the corpus, source weights cycling through 3, 1, 2, and a 2-epoch cap."""
    return mix_sources(docs, cycled_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words ``standard_mixture`` uses from each document, along with its source's target."""
    return standard_mixture(read_text_table(spark, folder, "documents")).usage()


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, ``base_failed`` (too short or repetitive) and overall rule result."""
    evaluated = apply_rules(read_text_table(spark, folder, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repeated_words"])
    ).alias("base_failed")
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *metrics,
        base_failed,
        "kept",
        array_join("failed_rules", ",").alias("reasons"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_text_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. Labels for 20% of the ids are ``held_out`` for model evaluation."""
    docs = read_text_table(spark, folder, "documents")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    scored = score_toxicity(
        docs,
        fit_toxicity(docs, read_table(spark, folder, "labels").filter(~is_held_out)),
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "n_hits",
        "n_misspelled",
        "n_quoted",
    )
