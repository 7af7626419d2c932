"""Tests for scratch space, checkpoints and concurrent actions."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from beanmart import runtime, session
from beanmart.folder import HadoopFolder
from beanmart.session import SCALE_SETTINGS


def test_checkpoint_uses_configured_folder(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(runtime.CHECKPOINT_SETTING, tmp_path)
    checkpointed = runtime.checkpoint(spark.range(10), largest=F.max("id"))
    assert (checkpointed.rows, checkpointed.measured, checkpointed.frame.count()) == (
        10,
        {"largest": 9},
        10,
    )
    assert list(tmp_path.glob("*/rdd-*/part-*"))
    assert str(tmp_path) in runtime.scratch_folder(spark, "work")


def test_scratch_table_resets_join_size_estimate(spark, capsys):
    df = spark.range(1000)
    joined = runtime.scratch_table(df.join(df, "id").join(df, "id").join(df, "id"))
    assert (joined.rows, joined.frame.count()) == (1000, 1000)
    joined.frame.explain("cost")
    assert re.search(r"sizeInBytes=[0-9.]+ KiB", capsys.readouterr().out)


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(runtime, "CHECKPOINT_SETTING", "spark.beanmart.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="a folder that all executors share"):
        runtime.shared_folder(spark)


def test_parallel_actions_preserve_result_order_and_propagate_errors(spark):
    assert runtime.run_in_parallel(
        spark, (spark.range(size).count for size in (3, 1, 2))
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(spark, [spark.range(1).count, partial(divmod, 1, 0)])


def test_shared_folder_defaults_to_spark_warehouse_subfolder(spark, monkeypatch):
    checkpoint_dirs = []
    monkeypatch.setattr(runtime, "CHECKPOINT_SETTING", "spark.beanmart.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    runtime.shared_folder(spark)
    assert [folder.rpartition("/")[0] for folder in checkpoint_dirs] == [
        spark.conf.get("spark.sql.warehouse.dir")
    ]


def test_scratch_space_is_cleaned_up_after_failure(spark):
    with pytest.raises(ZeroDivisionError), runtime.scratch_space(spark) as materialize:
        temp_table = materialize(spark.range(10).repartition(2), total=F.sum("id"))
        retained_table = runtime.scratch_table(temp_table.frame)
        files = temp_table.frame.inputFiles()
        divmod(temp_table.measured["total"], 0)
    assert files and not any(HadoopFolder(spark, file).exists() for file in files)
    assert retained_table.frame.count() == 10
    assert spark.conf.get(runtime.SHUFFLE_CLEANUP_SETTING, None) is None


def test_external_session_gets_defaults_only_for_unset_settings(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(session, "_adopted", set())
    overridden_key = "spark.sql.adaptive.skewJoin.enabled"
    configure(overridden_key, "false")
    for name in SCALE_SETTINGS.keys() - {overridden_key}:
        spark.conf.unset(name)
    runtime.shared_folder(spark)
    assert {name: spark.conf.get(name) for name in SCALE_SETTINGS} == SCALE_SETTINGS | {
        overridden_key: "false"
    }
