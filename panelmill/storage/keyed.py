"""Parquet tables with one row per key and support for upserts."""

import heapq
import json
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, lit, pmod, to_json, xxhash64
from pyspark.sql.types import StructType

from panelmill.functions.expressions import column, quoted
from panelmill.operators.columns import project_columns
from panelmill.operators.joins import append_batches
from panelmill.operators.latest import latest_per_key, sort_key_sql
from panelmill.operators.lookup import Lookup, apply_bloom_filter
from panelmill.operators.partitions import repartition_by_keys, choose_partition_count
from panelmill.runtime.frames import local_frame, get_shuffle_partitions
from panelmill.runtime.scratch import pin
from panelmill.storage.versions import VersionLog

_N_BUCKETS = 1 << 16
_MAX_RANGES = 64
_FOLDERS_PER_TASK, _MAX_FOLDERS = 4, 1024
_ROWS_PER_PAGE = 2000
# Pruning stored rows by a set of keys only pays off if those keys are at most this fraction of the table.
_MAX_PRUNING_FRACTION = 0.25


def _bucket(key: str) -> Column:
    return pmod(xxhash64(column(key)), lit(_N_BUCKETS)).cast("int")


def _bucket_range_predicate(buckets: list[int]) -> str:
    """Build a partition and row predicate that covers the buckets with a few ranges, split at the widest gaps."""
    ordered = sorted(buckets)
    splits = sorted(
        heapq.nlargest(
            _MAX_RANGES - 1,
            range(1, len(ordered)),
            lambda i: ordered[i] - ordered[i - 1],
        )
    )
    ranges = [
        (ordered[start], ordered[stop - 1])
        for start, stop in pairwise([0, *splits, len(ordered)])
        if stop
    ]
    if sum(high - low for low, high in ranges) > _N_BUCKETS * 0.8:
        return "true"
    partition_filter = (
        " OR ".join(f"_high >= {low} AND _low <= {high}" for low, high in ranges)
        or "false"
    )
    row_filter = (
        " OR ".join(f"_bucket >= {low} AND _bucket <= {high}" for low, high in ranges)
        or "false"
    )
    return f"({partition_filter}) IS NOT FALSE AND ({row_filter})"


class AffectedKeys:
    """The keys, or key groups, affected by a batch: the checkpointed `on` columns of its rows.

    The first `on` column must be the first key column of the table being queried.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]):
        min_aggs = {f"min_{name}": F.min(column(name)) for name in on}
        max_aggs = {f"max_{name}": F.max(column(name)) for name in on}
        self.on = list(on)
        self.rows = Lookup(
            df, buckets=to_json(collect_set(_bucket(on[0]))), **min_aggs, **max_aggs
        )

    def within(self, stored: DataFrame) -> DataFrame:
        """Filter stored rows to the affected keys, pruning partitions and pages outside the batch's buckets.

        If there are too many keys to broadcast, only the rows that pass a Bloom filter are shuffled.
        """
        bounds = self.rows.measures
        pruned = stored.where(
            _bucket_range_predicate(json.loads(self.rows.measures["buckets"]))
        )
        for name in self.on:
            pruned = pruned.where(
                column(name).between(bounds[f"min_{name}"], bounds[f"max_{name}"])
            )
        if not self.rows.is_small:
            pruned = apply_bloom_filter(pruned, self.rows.frame, self.on)
        return project_columns(
            pruned.join(self.rows.hinted, self.on, "left_semi"), stored.columns
        )


class KeyedTable(VersionLog):
    """A merge-on-read table: a base snapshot plus change sets. Later sets win, so a merge writes only its own rows.

    A set is compacted with all later sets once their combined size reaches its own. Both the number of sets
    and the number of times a row is rewritten stay logarithmic in the table size.

    Rows are hash-bucketed by their first key column and partitioned by bucket range, so a batch with few distinct
    values of that column opens few files and reads few rows from them. Keys are never null. All operations are
    idempotent.
    """

    order: Sequence[str] = ("_set_no",)

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._schema_text = schema
        self._schema = StructType.fromDDL(schema)

    def read(self, affected_keys: AffectedKeys | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to `affected_keys`. Empty if the table was never written."""
        sizes = self._sizes()
        if not sizes:
            return local_frame(self.spark, [], self._schema_text)
        if affected_keys is None:
            return self._live(self._all_rows(sizes))
        return self._live(
            self._folded(list(map(self._scan, sizes)), affected_keys.within)
        )

    def apply(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        basis: object = None,
        n_rows: int = 0,
    ) -> int:
        """Atomically apply upserts and deletes, at most one per key, and return their count (0 changes nothing).

        `n_rows` is an optional row count estimate, used to choose the number of tasks that sort a large batch.
        """
        changes = self._flagged(upserts, is_deleted=False)
        if deletes is not None:
            changes = changes.unionByName(self._flagged(deletes, is_deleted=True))
        name, n_changes = self._write(changes, n_rows)
        stored_sizes = self._sizes()
        if n_changes or not stored_sizes:
            sizes = self._compacted({**stored_sizes, name: n_changes})
            self.publish(list(sizes), basis, n_rows=list(sizes.values()))
        return n_changes

    def newer_rows(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Return the rows of `df` (one per key) that are new or newer by `order`, with the old row in ``replaced``."""
        if not self._sizes():
            return df.withColumn("replaced", lit(None).cast(self._schema))
        batch = AffectedKeys(df, self.keys)
        keys = map(quoted, self.keys)
        version = sort_key_sql(order)
        n_incoming = batch.rows.measures["n_rows"]
        n_stored = sum(self._sizes().values())
        should_prune = n_incoming <= _MAX_PRUNING_FRACTION * n_stored
        candidates = self.read(batch if should_prune else None)
        stored = candidates.selectExpr(
            *keys, "struct(*) AS replaced", f"{version} AS _stored"
        )
        n_rows = n_incoming + (n_incoming if should_prune else n_stored)
        incoming, stored = (
            repartition_by_keys(side, self.keys, n_rows)
            for side in (batch.rows.frame, stored)
        )
        joined = incoming.join(
            stored if should_prune else stored.hint("merge"), self.keys, "left"
        )
        return joined.where(f"_stored IS NULL OR _stored < {version}").drop("_stored")

    def replace_groups(
        self, groups: AffectedKeys, df: DataFrame, basis: object = None
    ) -> int:
        """Upsert `df` and delete all other rows in the given groups."""
        if not self._sizes():
            return self.apply(df, basis=basis)
        df = pin(df)
        return self.apply(df, self.read(groups).join(df, self.keys, "left_anti"), basis)

    def _sizes(self) -> dict[str, int]:
        """Return the row counts of the base snapshot and each change set, oldest first."""
        manifest = self.current()
        return (
            dict(zip(manifest["data"], manifest["n_rows"], strict=True))
            if manifest
            else {}
        )

    def _compacted(self, sizes: dict[str, int]) -> dict[str, int]:
        names, counts = list(sizes), list(sizes.values())
        compact_from = next(
            (i for i in range(len(names) - 1) if sum(counts[i + 1 :]) >= counts[i]),
            None,
        )
        if compact_from is None:
            return sizes
        n_rows = sum(counts[compact_from:])
        # Tombstones must be retained until they are compacted into the base snapshot.
        merged = self._folded(
            list(map(self._scan, names[compact_from:])), n_rows=n_rows
        )
        compacted_entry = self._write(
            merged if compact_from else merged.where("NOT _deleted"), n_rows
        )
        return dict([*list(sizes.items())[:compact_from], compacted_entry])

    def _all_rows(self, sizes: dict[str, int]) -> DataFrame:
        """Merge all sets. If there are few changes, a Bloom filter lets unaffected base rows skip the shuffle."""
        (base, *change_sets), (n_base, *n_changes) = (
            map(self._scan, sizes),
            sizes.values(),
        )
        if not change_sets:
            return base
        if sum(n_changes) > _MAX_PRUNING_FRACTION * n_base:
            return self._overlaid(base, change_sets, sum(sizes.values()))
        candidates, unaffected = (
            apply_bloom_filter(base, append_batches(change_sets), self.keys, matches)
            for matches in (True, False)
        )
        return unaffected.unionByName(
            self._folded([candidates, *change_sets], n_rows=2 * sum(n_changes))
        )

    def _overlaid(
        self, base: DataFrame, change_sets: list[DataFrame], n_rows: int
    ) -> DataFrame:
        base, changes = (
            repartition_by_keys(side, self.keys, n_rows)
            for side in (base, append_batches(change_sets))
        )
        return base.join(changes, self.keys, "left_anti").unionByName(
            self._folded(change_sets, n_rows=n_rows)
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return project_columns(df.where("NOT _deleted"), self._schema.names)

    def _folded(
        self,
        dfs: list[DataFrame],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
        n_rows: int = 0,
    ) -> DataFrame:
        """Return the latest row per key across `dfs`, including tombstones. `n_rows` sizes the shuffle."""
        if len(dfs) == 1:
            return prefilter(dfs[0])
        numbered = [df.withColumn("_set_no", lit(i)) for i, df in enumerate(dfs)]
        candidates = repartition_by_keys(
            prefilter(append_batches(numbered)), self.keys, n_rows
        )
        return latest_per_key(candidates, self.keys, self.order).drop("_set_no")

    def _scan(self, name: str) -> DataFrame:
        schema = (
            f"{self._schema_text}, _deleted boolean, _bucket int, _low int, _high int"
        )
        return self.spark.read.schema(schema).parquet(self.data_path(name))

    def _flagged(self, df: DataFrame, is_deleted: bool) -> DataFrame:
        return df.to(self._schema).withColumn("_deleted", lit(is_deleted))

    def _write(self, df: DataFrame, n_rows: int) -> tuple[str, int]:
        """Write sorted rows in small pages, so that later batches can skip data using Parquet's page indexes."""
        name = self.new_data_name()
        write_metrics = Observation()
        span = -(
            -_N_BUCKETS
            // min(_FOLDERS_PER_TASK * get_shuffle_partitions(self.spark), _MAX_FOLDERS)
        )
        low = expr(f"_bucket - _bucket % {span}")
        bucketed = df.withColumn("_bucket", _bucket(self.keys[0])).withColumns(
            {"_low": low, "_high": low + span - 1}
        )
        order = ["_low", "_high", "_bucket", *map(column, self.keys[:2])]
        n_tasks = choose_partition_count(self.spark, n_rows)
        shuffled = (
            bucketed.repartitionByRange(n_tasks, *order[2:])
            if n_tasks
            else bucketed.hint("rebalance", "_low")
        )
        sorted_df = shuffled.sortWithinPartitions(*order)
        writer = sorted_df.observe(
            write_metrics, count("*").alias("n_rows")
        ).write.partitionBy("_low", "_high")
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
            self.data_path(name)
        )
        return name, write_metrics.get["n_rows"]


class LatestRecordTable(KeyedTable):
    """A table that keeps the latest row per key by `order`, regardless of when it was written.

    Rows can therefore be upserted in any order and any number of times, without reading the stored rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        super().__init__(spark, path, schema, keys)
        self.order = list(order)

    def _overlaid(
        self, base: DataFrame, change_sets: list[DataFrame], n_rows: int
    ) -> DataFrame:
        return self._folded([base, *change_sets], n_rows=n_rows)
