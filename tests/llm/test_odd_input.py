"""Contract tests for operators that add columns: each must handle edge cases and preserve its input rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from beanmart.llm.decontamination import find_contamination
from beanmart.llm.html_extraction import extract_main_text
from beanmart.llm.licenses import scan_licenses
from beanmart.llm.near_duplicates import near_duplicates
from beanmart.llm.quality_rules import apply_rules
from beanmart.llm.repeats import remove_repeats
from beanmart.llm.resampling import importance_resample
from beanmart.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import edge_case_documents


def contamination(docs):
    benchmark_df = docs.filter("doc_id IS NULL OR doc_id < 6").withColumnRenamed(
        "doc_id", "item_id"
    )
    return find_contamination(docs, benchmark_df)


def toxicity(docs):
    labels_df = docs.withColumn("toxic", when(col("doc_id") != 4, col("doc_id") % 2))
    return score_toxicity(docs, fit_toxicity(docs, labels_df))


# Each operator, with its expected output values for a document with no words.
OPERATORS = {
    "licenses": (scan_licenses, {"licenses": [], "license_category": "none"}),
    "contamination": (
        contamination,
        {"contaminated": False, "item_ids": [], "matched_tokens": 0},
    ),
    "resampling": (
        lambda docs: importance_resample(docs, docs),
        {"log_weight": None, "kept": False},
    ),
    "near_duplicates": (near_duplicates, {"n_shingles": 0, "kept": True}),
    "repeats": (remove_repeats, {"removed_spans": []}),
    "rules": (
        apply_rules,
        {"n_words": 0, "failed_rules": ["too_short"], "kept": False},
    ),
    "html": (
        lambda docs: extract_main_text(docs, html_column="text", text_column="article"),
        {"article": ""},
    ),
    "toxicity": (toxicity, {"n_hits": 0, "evidence": 0.0, "predicted": 0}),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows(spark, name):
    operator, defaults = OPERATORS[name]
    docs = edge_case_documents(spark)
    result_df = operator(
        docs.withColumns({column: lit("stale") for column in defaults})
    )
    rows = result_df.collect()

    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter(
        tuple(row[column] for column in docs.columns) for row in rows
    ) == Counter(map(tuple, docs.collect()))
    blank_rows = [row for row in rows if not (row.text or "").strip()]
    assert [{column: row[column] for column in defaults} for row in blank_rows] == [
        defaults
    ] * 4
    first, duplicate = (row for row in rows if row.doc_id == 5)
    assert first == duplicate


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize(("condition", "rows"), [("false", 0), ("text IS NULL", 2)])
def test_handles_empty_input_and_all_null_text(spark, name, condition, rows):
    operator, defaults = OPERATORS[name]
    result_df = operator(edge_case_documents(spark).filter(condition)).select(*defaults)
    assert [row.asDict() for row in result_df.collect()] == [defaults] * rows


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_invalid_utf8(spark, name):
    # The byte sequence is intentionally invalid UTF-8.
    invalid_text_expr = (
        "repeat('some words ', 50) || CAST(X'FF20C3' AS STRING) || ' more' AS text"
    )
    operator, defaults = OPERATORS[name]
    assert (
        len(
            operator(spark.range(4).selectExpr("id AS doc_id", invalid_text_expr))
            .select(*defaults)
            .collect()
        )
        == 4
    )
