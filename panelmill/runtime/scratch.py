"""Checkpoints and scratch storage for intermediate results that must survive executor loss.

Everything is stored under ``spark.checkpoint.dir``, a directory shared by all cluster nodes.
"""

import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from panelmill.runtime.sizes import broadcast_limit, hide_from_optimizer, size_in_bytes

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _local_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _local_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every node of the cluster can reach"
        )
    return tempfile.mkdtemp(prefix="panelmill-")


def application_folder(spark: SparkSession, name: str) -> str:
    """Return a named scratch directory path that is stable across all jobs of this Spark application."""
    return f"{shared_folder(spark)}/panelmill-{spark.sparkContext.applicationId}/{name}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused scratch directory path."""
    return application_folder(spark, f"{prefix}-{uuid.uuid4().hex}")


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that plans can reuse it without recomputation."""
    return checkpoint_and_measure(df)[0]


def checkpoint_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame, computing its size (``n_bytes``) and the given aggregates in the same pass.

    A checkpoint inherits its source's size estimate, which ignores rows that were exploded, decoded or generated
    by tasks. That estimate is therefore dropped if the measured size exceeds the broadcast threshold.
    """
    spark = df.sparkSession
    observation = Observation()
    shared_folder(spark)
    metric_exprs = {"n_bytes": size_in_bytes(df.schema), **aggregates}
    checkpointed = df.observe(
        observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
    ).checkpoint()
    metrics = observation.get
    return (
        checkpointed
        if metrics["n_bytes"] <= broadcast_limit(spark)
        else hide_from_optimizer(checkpointed)
    ), metrics
