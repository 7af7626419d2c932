"""Test each corpus pipeline stage on a synthetic corpus with one targeted case per stage."""

from collections import Counter
from concurrent.futures import wait

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from beanmart.runtime import scratch_table, side_by_side
from tests.comparing import assert_rows
from tests.llm.corpora import edge_case_documents, prose

PASSAGE, QUESTION = prose(500, 55), prose(501, 25)
TEXTS = {
    **{doc_id: prose(doc_id, 200) for doc_id in range(100)},
    100: " ".join(f"{word.upper()}!!" for word in prose(100, 200).split()),
    101: prose(1, 200),
    102: f"{prose(2, 200)} and more",
    103: f"{prose(103, 150)} {PASSAGE}",
    104: f"{prose(104, 150)}\n{PASSAGE}",
    105: f"{prose(105, 150)} {QUESTION} {prose(106, 20)}",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        (doc_id, text, "en", f"source{doc_id % 4}", len(text))
        for doc_id, text in TEXTS.items()
    ]
    tables = {
        "documents": (
            docs,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": (
            [(doc_id, 1, 0) for doc_id in range(0, 100, 2)],
            "doc_id bigint, quality int, toxic int",
        ),
        "benchmark": ([(0, QUESTION)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def stage_results(spark, docs, corpus_dir: str) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(scratch_table(stage(spark, results[-1], corpus_dir)).frame)
    return results


@pytest.fixture(scope="module")
def results(spark, corpus) -> list:
    return stage_results(
        spark, spark.read.parquet(f"{corpus}/documents.parquet"), corpus
    )


def test_each_stage_removes_only_its_target_case(results):
    *cleaned_dfs, mix_df = results
    assert all(df.dtypes == cleaned_dfs[0].dtypes for df in cleaned_dfs)
    texts = [{row.doc_id: row.text for row in df.collect()} for df in cleaned_dfs]
    assert [sorted(TEXTS.keys() - kept) for kept in texts[1:]] == [
        [100],
        *[[100, 101, 102]] * 2,
        [100, 101, 102, 105],
    ]
    assert texts[-1].items() - TEXTS.items() == {(104, f"{prose(104, 150)}\n")}
    assert cleaned_dfs[-1].filter("n_chars != length(text)").count() == 0

    mix_rows = mix_df.collect()
    assert all(row.text in texts[-1][row.doc_id] for row in mix_rows)
    word_count = sum(len(text.split()) for text in texts[-1].values())
    assert sum(row.n_words for row in mix_rows) == pytest.approx(
        1.5 * word_count, abs=2
    )


def test_mix_is_deterministic_after_repeated_shuffle_output_loss(
    spark, configure, corpus, results
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    spark_env = spark.sparkContext._jsc.sc().env()
    with side_by_side(spark) as submit:
        future = submit(corpus_pipeline.run, spark, corpus)
        for _ in range(25):
            wait([future], timeout=0.6)
            # Simulate node loss: unregistering the map outputs forces Spark to recompute upstream stages.
            spark_env.mapOutputTracker().removeOutputsOnHost(
                spark_env.blockManager().blockManagerId().host()
            )
    assert_rows(future.result(), results[-1])


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(spark, corpus):
    user_columns = dict.fromkeys(
        ["kept", "contaminated", "kept_text", "removed_spans", "log_weight"],
        lit("mine"),
    )
    docs = edge_case_documents(spark).withColumns(user_columns)
    *cleaned_dfs, mix_df = stage_results(spark, docs, corpus)
    assert all(df.dtypes == docs.dtypes for df in cleaned_dfs)
    rows = cleaned_dfs[-1].collect()
    assert {tuple(row)[3:] for row in rows} == {tuple(docs.first())[3:]}
    counts_by_id = Counter(row.doc_id for row in rows)
    assert [counts_by_id[doc_id] for doc_id in (1, 2, 3, 5, 6, None, 10)] == [
        0,
        0,
        0,
        1,
        2,
        1,
        1,
    ]
    assert {row.doc_id for row in mix_df.select("doc_id").collect()} == set(
        counts_by_id
    )


def test_empty_corpus_produces_empty_output(spark, corpus):
    assert [
        df.count()
        for df in stage_results(spark, edge_case_documents(spark).limit(0), corpus)
    ] == [0] * 6
