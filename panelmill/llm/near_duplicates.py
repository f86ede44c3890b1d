"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

1. Sketch every text in one pass, and collapse texts with identical shingle sets into a single *node*.
2. Group nodes that share an LSH band into a *bucket*. Only these nodes are re-read to compute full shingle sets.
3. Pack nodes into *blocks* of bounded size, co-locating neighbours. Each task takes a *tile* of one or two blocks,
   verifies its candidate pairs, and emits the components to merge. Candidate pairs are never shuffled.
4. The first pass assigns each node to about two tiles, which connects even a huge duplicate cluster in linear work.
   For buckets that still span several components, a second pass compares each node outside the largest component
   with all other nodes. Every candidate pair is thus tested or already connected, regardless of bucket size.
   Second-pass tiles are pruned by signature first, and full sets are joined only for nodes with candidates left.
5. Pages generated from one template create hot buckets of non-duplicates that would need an all-pairs comparison.
   Their nodes are rebucketed by their rarest shingles before the second pass (prefix filtering), which preserves
   every pair that meets the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from panelmill.llm.kernels.arrays import chunk_texts
from panelmill.llm.kernels.minhash import SHINGLE_TYPE, SIGNATURE_TYPE, SimilarityConfig
from panelmill.llm.support.components import STARS_SCHEMA, connected_components
from panelmill.llm.support.offsets import with_offsets
from panelmill.llm.support.rows import KeyedTable, filter_by_keys, sanitize_text
from panelmill.operators.lookup import Lookup
from panelmill.runtime.frames import repartition_evenly
from panelmill.runtime.scratch import pin, checkpoint_and_measure
from panelmill.runtime.workers import ship_package

BLOCK_NODES = 512

# When sizing blocks, this many shingles count as one additional node.
_SHINGLES_PER_NODE = 2048
# Capacity of a merged block, in full blocks, and the fixed overhead per node, in shingles.
_BUNDLE_BLOCKS, _NODE_SHINGLES = 2, 128
_SKETCH = pa.schema(
    {
        "key": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "signature": pa.binary(),
        "shingles": pa.binary(),
    }
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster near-duplicates and annotate each row with ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are connected if the Jaccard similarity of their full sets of shingle hashes meets the threshold.
    ``component_id`` is the smallest id in the connected component. Exactly one row per component is kept: the row
    with that id, or one such row if the id is duplicated. Null ids sort last. Null texts and texts with no words
    have no shingles and never match. `block_nodes` bounds memory use per task and doesn't affect the result.
    """
    keyed = KeyedTable(docs, id_column)
    annotations = _find_duplicate_components(
        keyed, similarity, text_column, block_nodes
    ).selectExpr(
        "key", "n_shingles", "component AS component_id", "key = component AS kept"
    )
    return keyed.attach(keyed.keys_to_ids(annotations, "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with their original columns."""
    keyed = KeyedTable(docs, id_column)
    return keyed.without(
        _find_duplicate_components(keyed, similarity, text_column, block_nodes).where(
            "key != component"
        )
    )


def _find_duplicate_components(
    keyed: KeyedTable, similarity: SimilarityConfig, text_column: str, block_nodes: int
) -> DataFrame:
    """Return ``n_shingles`` and ``component`` (the smallest connected key) for each ``key``."""
    texts = keyed.select(text=sanitize_text(text_column).cast("binary"))
    ship_package(texts.sparkSession)
    sketches = pin(
        _compute_sketches(texts, similarity, with_shingles=False).drop("shingles")
    )
    non_empty = sketches.where("n_shingles > 0")
    nodes = pin(
        non_empty.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("key").alias("node")
        )
    )

    buckets = nodes.select(
        "node", "n_shingles", explode(_band_keys(similarity)).alias("bucket")
    )
    shared_buckets = (
        buckets.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("node").alias("leader"))
        .where("size > 1")
    )
    members = pin(Lookup(shared_buckets).join(buckets, ["bucket"], row_key="node"))
    sets = pin(
        _compute_sketches(
            filter_by_keys(texts, members.selectExpr("node AS key")),
            similarity,
            with_shingles=True,
        )
    )
    sets = sets.selectExpr("key AS node", "signature", "shingles")

    node_groups = members.groupBy("node", "n_shingles").agg(
        expr("max(struct(size, bucket)).bucket AS group"),
        collect_set("leader").alias("leaders"),
    )
    blocks = _blocks(node_groups, block_nodes)
    labels = pin(
        connected_components(
            _mergers(_build_intra_group_tiles(blocks), sets, similarity)
        )
    )
    unresolved, metrics = checkpoint_and_measure(
        _find_unresolved_members(members.drop("leader"), blocks, labels),
        most_outside=zeroifnull(F.max("weight_outside")),
    )
    # Once the nodes outside a bucket's largest component exceed one merged block, rebucketing is cheaper than
    # pairwise comparison.
    if metrics["most_outside"] > (skew_threshold := _merged_block_weight(block_nodes)):
        hot_nodes = pin(
            unresolved.where(col("weight_outside") > skew_threshold)
            .select("node", "n_shingles")
            .distinct()
        )
        rebucketed = _find_unresolved_members(
            _rebucket_by_rare_shingles(hot_nodes.join(sets, "node"), similarity),
            blocks,
            labels,
        )
        unresolved = pin(
            _filter_buckets_with_external_nodes(unresolved, hot_nodes).unionByName(
                rebucketed
            )
        )
    if metrics["most_outside"]:
        tiles = _prune_tiles_by_signature(
            _build_cross_block_tiles(unresolved, block_nodes),
            nodes.select("node", "signature"),
            similarity,
        )
        labels = connected_components(
            labels.unionByName(_mergers(tiles, sets, similarity))
        )

    components = nodes.join(labels, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("first")
    )
    labelled = Lookup(components).join(
        sketches.drop("signature"), ["fingerprint"], "left", row_key="key"
    )
    return labelled.select(
        "key", "n_shingles", coalesce("first", "key").alias("component")
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, with_shingles: bool
) -> DataFrame:
    def sketch_text(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        shingle_bytes = shingles.tobytes()
        signature = similarity.signature(shingles).tobytes()
        return (
            len(shingles),
            xxh3_128_digest(shingle_bytes),
            signature,
            shingle_bytes if with_shingles else None,
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                sketch_columns = zip(
                    *map(sketch_text, batch["text"][chunk].to_pylist())
                )
                yield pa.record_batch(
                    [batch["key"][chunk], *map(list, sketch_columns)], _SKETCH
                )

    return texts.mapInArrow(
        sketch_batches,
        "key long, n_shingles long, fingerprint binary, signature binary, shingles binary",
    )


def _band_keys(similarity: SimilarityConfig) -> Column:
    n_bands, rows_per_band = similarity.bands
    bytes_per_band = rows_per_band * SIGNATURE_TYPE.itemsize
    band_sql = f"substring(signature, number * {bytes_per_band} + 1, {bytes_per_band})"
    return expr(
        f"transform(sequence(0, {n_bands - 1}), number -> xxhash64(number, {band_sql}))"
    )


def _blocks(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Split each ``group`` into blocks by size, and hash each node to a ``block`` and a ``second_block``."""
    group_size = F.sum(1 + col("n_shingles") / _SHINGLES_PER_NODE)
    large_groups = (
        nodes.groupBy("group")
        .agg(ceil(group_size / block_nodes).alias("n_blocks"))
        .where("n_blocks > 1")
    )
    block_columns = {
        name: xxhash64(
            "group", pmod(xxhash64("node", lit(name)), coalesce("n_blocks", lit(1)))
        )
        for name in ("block", "second_block")
    }
    return pin(
        Lookup(large_groups)
        .join(nodes, ["group"], "left", row_key="node")
        .withColumns(block_columns)
    )


def _build_intra_group_tiles(blocks: DataFrame) -> DataFrame:
    """Build the first-pass tiles.

    Overlapping blocks connect nodes within a large group. Bucket leaders are replicated to their members' tiles to
    connect different groups.
    """
    member_tiles = blocks.selectExpr(
        "explode(array(block, second_block)) AS tile", "node"
    )
    leader_tiles = blocks.selectExpr("block AS tile", "explode(leaders) AS node")
    return (
        member_tiles.union(leader_tiles)
        .distinct()
        .selectExpr("tile", "node", "node AS component", "0 AS side")
    )


def _find_unresolved_members(
    members: DataFrame, blocks: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the members of buckets containing unconnected nodes that may not have been compared yet.

    Each row has its ``component``, the ``host`` (the component with the most nodes in the bucket), and
    ``weight_outside`` (the total weight of the bucket's nodes outside that component).
    """
    assignments = blocks.join(labels, "node", "left").select(
        "node", "block", expr("nvl(component, node) AS component")
    )
    labelled = pin(members.join(assignments, "node"))
    component_stats = labelled.groupBy("bucket", "component").agg(
        count("*").alias("n_nodes"),
        _weight(),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        expr("max(struct(n_nodes, component)).component AS host"),
        expr(
            "sum(weight) - max(struct(n_nodes, component, weight)).weight AS weight_outside"
        ),
        expr("count(*) > 1 AND min(low) < max(high) AS is_open"),
    )
    return Lookup(buckets.where("is_open").drop("is_open")).join(
        labelled.drop("block"), ["bucket"], row_key="node"
    )


def _rebucket_by_rare_shingles(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Rebucket nodes by shingle so that any pair meeting the similarity threshold t shares a bucket.

    Uses prefix filtering (Xiao et al., 2008), ranking each set's shingles by descending frequency. If two sets share
    k shingles, the rarest of them has rank at least k in both, and k is at least t of the larger set and 2t / (1 + t)
    of the smaller. It is therefore enough to keep relative ranks of at least t, and only in buckets where some member
    reaches 2t / (1 + t). Template boilerplate ranks below these cutoffs.
    """
    width = SHINGLE_TYPE.itemsize
    t = similarity.exact_threshold
    keys = f"transform(sequence(0, int(n_shingles) - 1), at -> xxhash64(substr(shingles, at * {width} + 1, {width})))"
    shingles = repartition_evenly(nodes, "node").selectExpr(
        "node", "n_shingles", f"explode({keys}) AS bucket"
    )
    shared_buckets = Lookup(
        shingles.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    rank = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("size"), "bucket"))
        .cast("long")
    )

    def rank_at_least(cutoff: Fraction) -> Column:
        return col("rank") * cutoff.denominator >= col("n_shingles") * cutoff.numerator

    rare_shingles = pin(
        shared_buckets.join(shingles, ["bucket"], row_key="node")
        .withColumn("rank", rank)
        .where(rank_at_least(t))
    )
    candidate_buckets = Lookup(
        rare_shingles.where(rank_at_least(2 * t / (1 + t))).select("bucket").distinct()
    )
    return candidate_buckets.join(
        rare_shingles.drop("rank"), ["bucket"], row_key="node"
    )


def _filter_buckets_with_external_nodes(
    members: DataFrame, hot_nodes: DataFrame
) -> DataFrame:
    """Return all members of buckets that contain at least one node not in `hot_nodes`."""
    buckets = Lookup(
        members.join(hot_nodes, "node", "left_anti").select("bucket").distinct()
    )
    return buckets.join(members, ["bucket"], row_key="node")


def _build_cross_block_tiles(members: DataFrame, block_nodes: int) -> DataFrame:
    """Build the second-pass tiles.

    Nodes outside a bucket's largest component (``is_outsider``) are paired with every block in the bucket, while
    nodes inside it are paired only with outsider blocks. Outsiders are packed into separate blocks, so a few of them
    add just one tile per block, even if the largest component is huge.
    """
    members = members.withColumn("is_outsider", expr("component != host"))
    nodes = members.groupBy("node", "n_shingles").agg(
        expr("xxhash64(max(struct(size, host)).host, bool_or(is_outsider)) AS group"),
        expr("bool_or(is_outsider) AS is_outsider"),
    )
    blocks = _blocks(nodes, block_nodes)
    blocks = _merge_blocks(blocks.where("is_outsider"), block_nodes).union(
        blocks.where("NOT is_outsider")["node", "block"]
    )
    assignments = pin(
        members.select("bucket", "node", "component", "is_outsider").join(
            blocks, "node"
        )
    )
    join_key_sql = "explode(array(true, NOT is_outsider)) AS is_outsider"
    candidate_blocks = Lookup(
        assignments.selectExpr(
            "bucket", join_key_sql, "block AS other_block"
        ).distinct()
    )
    node_block_pairs = candidate_blocks.join(
        assignments, ["bucket", "is_outsider"], row_key="node"
    )
    return node_block_pairs.selectExpr(
        "xxhash64(least(block, other_block), greatest(block, other_block)) AS tile",
        "node",
        "component",
        "int(block > other_block) - int(block < other_block) AS side",
    ).distinct()


def _weight() -> Column:
    return F.sum(col("n_shingles") + _NODE_SHINGLES).alias("weight")


def _merged_block_weight(block_nodes: int) -> int:
    return _BUNDLE_BLOCKS * block_nodes * _SHINGLES_PER_NODE


def _merge_blocks(blocks: DataFrame, block_nodes: int) -> DataFrame:
    """Merge whole blocks and return the new ``block`` for each ``node``. Fewer blocks mean fewer tiles per node."""
    weights, metrics = checkpoint_and_measure(
        blocks.groupBy(expr("block AS key")).agg(_weight()), n_rows=count("*")
    )
    offsets = with_offsets(weights, [], col("weight"), metrics["n_rows"], seed=0)
    block_mapping = offsets.selectExpr(
        "key AS block", f"offset div {_merged_block_weight(block_nodes)} AS bundle"
    )
    return blocks.join(block_mapping, "block").selectExpr("node", "bundle AS block")


def _decode_signatures(tile: pa.Table) -> np.ndarray:
    return np.frombuffer(
        b"".join(tile["signature"].to_pylist()), SIGNATURE_TYPE
    ).reshape(len(tile), -1)


def _prune_tiles_by_signature(
    tiles: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop a node from a tile when signatures alone rule out all of its candidate pairs in that tile."""

    def prune_tile(tile: pa.Table) -> pa.Table:
        has_candidate = similarity.screen_tile(
            _decode_signatures(tile),
            tile["component"].to_numpy(),
            tile["side"].to_numpy(),
        )
        return tile.drop_columns("signature").filter(has_candidate)

    joined = tiles.join(signatures, "node")
    return pin(
        repartition_evenly(joined, "tile")
        .groupBy("tile")
        .applyInArrow(prune_tile, joined.drop("signature").schema)
    )


def _mergers(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component merges found in each tile as star graph edges."""

    def merge_components(tile: pa.Table) -> pa.Table:
        shingles = [
            np.frombuffer(shingle_bytes, SHINGLE_TYPE)
            for shingle_bytes in tile["shingles"].to_pylist()
        ]
        old_labels = tile["component"].to_numpy()
        new_labels = similarity.merge_tile(
            shingles, _decode_signatures(tile), old_labels, tile["side"].to_numpy()
        )
        has_merged = np.isin(new_labels, new_labels[new_labels != old_labels])
        return pa.table(
            list(np.unique([old_labels[has_merged], new_labels[has_merged]], axis=1)),
            ["node", "component"],
        )

    return pin(
        repartition_evenly(tiles.join(sets, "node"), "tile")
        .groupBy("tile")
        .applyInArrow(merge_components, STARS_SCHEMA)
    )
