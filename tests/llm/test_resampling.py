"""Tests for importance resampling. Low-quality texts are generated by corrupting clean prose."""

import math
from statistics import mean

import pytest
from pyspark.sql.functions import col

from beanmart.llm.resampling import importance_resample, kth_largest
from tests.comparing import assert_rows, final_plan
from tests.llm.corpora import collect_sorted, numbered_documents, prose

CLEAN = [prose(i, 30 + 3 * i) for i in range(200)]
JUNK = [
    " ".join(map(corrupt, prose(1000 + i, 200).split()))
    for corrupt in (
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word} " * 6,
    )
    for i in range(10)
]


@pytest.fixture
def targets(spark):
    return spark.range(0, len(CLEAN), 2).toDF("doc_id")


def test_keeps_unlabelled_clean_texts_and_rejects_low_quality_texts(spark, targets):
    rows = collect_sorted(
        importance_resample(numbered_documents(spark, CLEAN + JUNK), targets)
    )
    assert [row.kept for row in rows] == [True] * len(CLEAN) + [False] * len(JUNK)


def test_keeps_entire_clean_corpus_without_shuffle(spark, targets):
    sample_df = importance_resample(numbered_documents(spark, CLEAN), targets).filter(
        "kept"
    )
    assert sample_df.count() == len(CLEAN)
    assert (
        "Exchange" not in final_plan(sample_df)
        and final_plan(sample_df).count("ArrowEvalPython") == 1
    )


def test_selects_top_k_sampling_keys_regardless_of_partitioning(spark, targets):
    docs = numbered_documents(spark, CLEAN + JUNK)
    rows = sorted(
        importance_resample(docs, targets, sample_size=25).collect(),
        key=lambda row: -row.sampling_key,
    )
    assert [row.kept for row in rows] == [True] * 25 + [False] * (len(rows) - 25)
    assert_rows(importance_resample(docs.repartition(7), targets, sample_size=25), rows)
    reseeded_rows = (
        importance_resample(docs, targets, sample_size=25, seed=1)
        .filter("kept")
        .collect()
    )
    assert {row.doc_id for row in reseeded_rows} != {row.doc_id for row in rows[:25]}


def test_sampling_keys_are_pure_gumbel_noise_without_targets(spark, targets):
    rows = importance_resample(
        numbered_documents(spark, ["one text"] * 4000), targets.limit(0)
    ).collect()
    assert all(
        row.kept and row.log_weight == pytest.approx(0, abs=1e-9) for row in rows
    )
    for bound in (-1, 0, 2):
        assert mean(row.sampling_key <= bound for row in rows) == pytest.approx(
            math.exp(-math.exp(-bound)), abs=0.025
        )


@pytest.mark.parametrize("k", [1, 31_416, 50_000])
def test_kth_largest_is_exact_above_sort_threshold(spark, k):
    values_df = spark.range(50_000).select(
        (col("id") * 7919 % 50_000).cast("double").alias("value")
    )
    assert kth_largest(values_df, "value", k, 50_000) == 50_000 - k
