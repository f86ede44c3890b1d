"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, xxhash64

from panelmill.operators.lookup import Lookup, rows_per_task
from panelmill.runtime.scratch import pin, checkpoint_and_measure
from panelmill.runtime.workers import ship_package

STARS_SCHEMA = "node long, component long"


def connected_components(stars: DataFrame, level: int = 0) -> DataFrame:
    """Return one row per ``node``, with the smallest node in its connected component as ``component``.

    `stars` lists possibly overlapping sets of connected nodes in the same format, and each set includes a row for
    its smallest node. Every node is assigned to one of its sets, and overlapping sets become the nodes of the next
    level. After the first level the assignment is pseudorandom, so each level is a fraction of the size of the
    previous one, regardless of the graph's diameter. Each task processes a bounded number of edges.
    """
    spark = stars.sparkSession
    ship_package(spark)
    priority = xxhash64("component", lit(level)) if level else col("component")
    labels = pin(
        stars.groupBy("node").agg(min_by("component", priority).alias("component"))
    )
    overlaps = (
        stars.withColumnRenamed("component", "other")
        .join(labels, "node")
        .where("other != component")
    )
    edges, metrics = checkpoint_and_measure(
        overlaps.select("other", "component").distinct(), n_rows=count("*")
    )
    if metrics["n_rows"]:
        n_tasks = -(-metrics["n_rows"] // rows_per_task(spark))
        partitioned = (
            edges.coalesce(1)
            if n_tasks == 1
            else edges.repartition(n_tasks, "other", "component")
        )
        merged = partitioned.mapInArrow(_contract_partition, STARS_SCHEMA)
        labels = _relabel_components(
            labels,
            merged if n_tasks == 1 else connected_components(pin(merged), level + 1),
        )
    if level:
        min_nodes = (
            labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
        )
        labels = _relabel_components(labels, min_nodes)
    return labels


def _relabel_components(labels: DataFrame, parents: DataFrame) -> DataFrame:
    changes = Lookup(
        parents.where("node != component").selectExpr(
            "node AS component", "component AS parent"
        )
    )
    joined = changes.join(labels, ["component"], "left", row_key="node")
    return joined.selectExpr("node", "coalesce(parent, component) AS component")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the connected components of one partition's edges and yield them as star graphs."""
    edges = [
        np.stack([endpoints.to_numpy() for endpoints in batch.columns])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
