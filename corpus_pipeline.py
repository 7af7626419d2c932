"""From raw documents to a training mix: filter by quality, deduplicate, decontaminate, and mix the sources.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which also contains
``labels`` and ``benchmark``. All stages except the last preserve their input columns, regardless of column names.
Null ids, sources and other values pass through, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from beanmart.llm.decontamination import find_contamination
from beanmart.llm.expressions import WORD_PATTERN
from beanmart.llm.near_duplicates import drop_near_duplicates
from beanmart.llm.queries import standard_mixture
from beanmart.llm.repeats import remove_repeats
from beanmart.llm.resampling import importance_resample
from beanmart.llm.tables import read_high_quality_ids, read_table, read_text_table
from beanmart.runtime import scratch_space, scratch_table
from beanmart.session import build_session

# About 50 four-letter words with spaces, so repeated passages of more than 50 typical words are detected.
MIN_REPEAT_BYTES = 250


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling towards the high-quality examples. Documents with no words are dropped."""
    resampled_df = importance_resample(
        _alias_extra_columns(docs), read_high_quality_ids(spark, sf_dir)
    )
    return _restore_columns(resampled_df.filter("kept"), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Documents with no words are all kept."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long passages and update ``n_chars``. Drop modified documents left with no words."""
    deduped_df = remove_repeats(
        _alias_extra_columns(docs), MIN_REPEAT_BYTES, keep_first=True
    )
    is_unchanged = size("removed_spans") == 0
    updates = {"text": col("kept_text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("n_chars")).otherwise(
            length("kept_text")
        )
    return _restore_columns(
        deduped_df.filter(
            is_unchanged | col("kept_text").rlike(WORD_PATTERN)
        ).withColumns(updates),
        docs,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with no words are kept."""
    flagged_df = find_contamination(
        _alias_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.filter(~col("contaminated")), docs)


def mix_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training text pieces, each with its ``doc_id`` and position (``slot``, ``offset``) in the mix."""
    return standard_mixture(docs).pieces()


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared checkpoint directory."""
    docs = read_text_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_space(spark) as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir)).frame
        return scratch_table(last_stage(spark, docs, sf_dir)).frame


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Alias pass-through columns so that columns added by an operator cannot overwrite them."""
    core_columns = ("doc_id", "text", "n_chars")
    return docs.toDF(
        *(
            name if name in core_columns else f"carried_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_alias_extra_columns(docs).columns).toDF(*docs.columns)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder that holds documents, labels and benchmark as Parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
