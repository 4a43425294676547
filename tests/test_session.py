"""Tests for work directories, checkpointing and Spark config overrides."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cabinvoice import session


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a mock cluster-mode SparkSession, since tests cannot start a real one."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: conf.get(session.CHECKPOINT_DIR_KEY)
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.new_work_folder(mock_cluster_session({}), "results")


def test_work_dirs_are_unique_and_under_checkpoint_dir():
    spark = mock_cluster_session({session.CHECKPOINT_DIR_KEY: "hdfs:///scratch/"})
    first_dir, second_dir = (
        session.new_work_folder(spark, "results") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(
        "hdfs:///scratch/cabinvoice/results-"
    )


@pytest.mark.parametrize(("size", "expected"), [(0, None), (100, 4950)])
def test_checkpoint_metrics_count_each_row_once(spark, size, expected):
    checkpointed_df, metrics = session.checkpoint_with_metrics(
        spark.range(size).distinct(), ids=F.sum("id")
    )
    assert (checkpointed_df.count(), metrics) == (size, {"ids": expected})


def test_overridden_config_is_restored_after_error(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(KeyError), session.overridden(spark, {key: 3}):
        raise KeyError(spark.conf.get(key))
    assert spark.conf.get(key) == original_value
