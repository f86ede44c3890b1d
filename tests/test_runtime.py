"""Scratch directories, checkpointing and concurrent jobs."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from panelmill.operators.lookup import salted_join
from panelmill.operators.ranking import number_rows
from panelmill.runtime.scratch import new_folder, pin, shared_folder
from panelmill.runtime.threads import computed_once, run_concurrently
from tests.support import LARGE_DATA_SETTINGS, assert_rows, settings


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a fake SparkSession with no checkpoint directory set."""
    directories = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: directories[-1],
        setCheckpointDir=directories.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))


def test_local_session_does_not_require_checkpoint_dir():
    assert Path(shared_folder(make_fake_session("local[2]", {}))).is_dir()


def test_checkpoints_and_scratch_dirs_are_created_in_shared_dir(spark):
    assert new_folder(spark, "a").startswith(shared_folder(spark))
    assert new_folder(spark, "a") != new_folder(spark, "a")
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    checkpointed_df = pin(spark.range(5))
    assert (
        set(checkpoint_dir.iterdir()) - existing_paths and checkpointed_df.count() == 5
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark):
    df = spark.range(600).selectExpr("id", "if(id % 3 = 0, 0, id % 7) AS key")
    with settings(
        spark,
        LARGE_DATA_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        numbered_df, _ = number_rows(df, ["key", "id"])
        joined_df = salted_join(numbered_df, spark.range(7).toDF("key"), ["key"])
        expected = joined_df.collect()
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_rows(joined_df, expected)
    assert sorted(row.row_no for row in expected) == list(range(1, 601))


def test_concurrent_jobs_share_cached_value_and_inherit_local_properties(spark):
    class SlowComputation:
        calls = 0

        @computed_once
        def pool(self):
            self.calls += 1
            time.sleep(0.05)
            return spark.sparkContext.getLocalProperty("panelmill.test")

    computation = SlowComputation()
    spark.sparkContext.setLocalProperty("panelmill.test", "inherited")
    assert run_concurrently(spark, *[lambda: computation.pool] * 4) == ["inherited"] * 4
    assert computation.calls == 1
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
