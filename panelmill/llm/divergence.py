"""Measure lexical divergence between the sources of each language and find each source's most distinctive terms.

A *group* is a (language, source) pair. Its smoothed term frequencies form a sparse row over the language's vocabulary,
with a baseline value for missing terms. Pairwise distances are computed in *tiles*: two blocks of groups and one
vocabulary slice, sized to fit a single task. Each tile returns one dense row of partial distances per group, which
avoids materializing posting pairs or zero cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
    xxhash64,
)

from panelmill.llm.kernels.arrays import chunk_texts
from panelmill.llm.kernels.gustavson import SparseRows, compute_distance_corrections
from panelmill.llm.kernels.terms import count_terms
from panelmill.llm.support.rows import sanitize_text
from panelmill.operators.lookup import Lookup, rows_per_task
from panelmill.operators.ranking import number_within_groups
from panelmill.runtime.frames import repartition_evenly
from panelmill.runtime.scratch import pin
from panelmill.runtime.workers import ship_package

BLOCK_GROUPS = 1024

_COUNT_BATCH_BYTES = 4 << 20
_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "block", "peer_block", "slice"]


@dataclass(frozen=True)
class Smoothing:
    """Additive smoothing settings for converting term counts to scaled frequencies.

    A term that occurs `count` times out of N total occurrences, in a vocabulary of V terms, has the integer frequency
    ``1 + floor(scale * (count + prior) / (N + prior * V))``.

    Attributes:
        min_documents: Minimum document frequency for a term to be included in a language's vocabulary.
    """

    min_documents: int = 30
    prior: int = 5
    scale: int = 1_000_000_000

    def __post_init__(self):
        if self.prior < 1 or not 0 < self.scale <= 10**15:
            raise ValueError(
                "The prior must be at least 1, and the scale from 1 to 10^15"
            )

    def share(self, count: str, total: str) -> Column:
        """Return the smoothed frequency, or 0 if ``n_terms`` is 0. Uses decimals to stay exact at any corpus size."""
        numerator = f"{self.scale}BD * cast({count} + {self.prior} AS decimal(20, 0))"
        return expr(
            f"if(n_terms = 0, 0, 1 + {numerator} div ({total} + {self.prior} * n_terms))"
        )


def audit_sources(
    docs: DataFrame,
    smoothing: Smoothing = Smoothing(),
    n_terms: int = 50,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    block_groups: int = BLOCK_GROUPS,
) -> DataFrame:
    """Return two rankings (``item``, ``value``, ``rank``) per ``lang`` and ``source``, identified by ``part``.

    - ``pair``: all other sources in the language, ranked by the L1 distance between smoothed term frequencies.
    - ``term``: the top `n_terms` terms used by the source, ranked by how much their frequency exceeds the language's.

    Ranks are by descending value, with ties broken by item in UTF-8 order. Null texts, languages and sources are
    treated as empty strings. A group with no terms uses its baseline for every term, and all distances are 0 in a
    language with an empty vocabulary. Duplicate rows count as separate documents, other columns are ignored, and
    empty input returns no rows. `block_groups` limits memory per task and doesn't affect the result.
    """
    column_mapping = {"lang": lang_column, "source": source_column, "text": text_column}
    docs = docs.select(
        *[
            sanitize_text(input_column).alias(name)
            for name, input_column in column_mapping.items()
        ]
    )
    # After aggregation, even a very common term has at most one row per source, which limits window skew.
    term_window = Window.partitionBy("term", "lang")
    totals = {
        "n_in_lang": F.sum("n").over(term_window),
        "n_docs": F.sum("n_docs").over(term_window),
    }
    vocab_counts = pin(
        _compute_term_counts(docs)
        .withColumns(totals)
        .where(col("n_docs") >= smoothing.min_documents)
        .drop("n_docs")
    )
    groups = Lookup(_groups(docs, vocab_counts, smoothing, block_groups))
    postings = groups.join(vocab_counts, _GROUP_KEYS, row_key="term").withColumn(
        "p", smoothing.share("n", "group_total")
    )

    excess = col("p") - smoothing.share("n_in_lang", "lang_total")
    distinctive_terms = postings.select(
        *_GROUP_KEYS, col("term").alias("item"), excess.alias("value")
    ).where("value > 0")
    distances = _rank_items(
        _compute_pairwise_distances(postings, groups, block_groups), "pair"
    )
    return distances.union(
        _rank_items(distinctive_terms, "term").where(col("rank") <= n_terms)
    )


def _compute_term_counts(docs: DataFrame) -> DataFrame:
    """Count occurrences (``n``) and documents (``n_docs``) per group and ``term``, without exploding the texts."""
    ship_package(docs.sparkSession)

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_texts(batch["text"], _COUNT_BATCH_BYTES):
                chunk, first_row_by_key = pa.table(batch[row_slice]), {}
                keys = zip(
                    *(chunk[name].cast(pa.binary()).to_pylist() for name in _GROUP_KEYS)
                )
                group_ids = np.array(
                    [
                        first_row_by_key.setdefault(key, row)
                        for row, key in enumerate(keys)
                    ]
                )
                counts = count_terms(batch["text"][row_slice], group_ids)
                output_columns = (
                    chunk.select(_GROUP_KEYS).take(counts["group"]).columns
                    + counts.columns[1:]
                )
                yield from pa.table(
                    output_columns, _GROUP_KEYS + counts.column_names[1:]
                ).to_batches()

    partial_counts = docs.mapInArrow(
        count_partition_terms,
        "lang string, source string, term string, n long, n_docs long",
    )
    return partial_counts.groupBy(*_GROUP_KEYS, "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")
    )


def _groups(
    docs: DataFrame, vocab_counts: DataFrame, smoothing: Smoothing, block_groups: int
) -> DataFrame:
    """Return each group's index within its language (``number``), total count, ``baseline`` and language statistics."""
    group_counts = (
        docs.selectExpr(*_GROUP_KEYS, "0L AS n")
        .distinct()
        .union(vocab_counts.select(*_GROUP_KEYS, "n"))
    )
    group_totals = group_counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("n").alias("group_total"), F.count("*").alias("n_postings")
    )
    numbered_groups = number_within_groups(
        group_totals, ["lang"], [xxhash64("source"), "source"], "number"
    )
    n_blocks = f"ceil(count(*) / {block_groups})"
    postings_per_block = f"sum(n_postings) / {n_blocks} + max(n_postings)"
    lang_totals = numbered_groups.groupBy("lang").agg(
        expr("sum(group_total) AS lang_total"),
        expr(f"{n_blocks} AS n_blocks"),
        expr(
            f"ceil(({postings_per_block}) / {rows_per_task(docs.sparkSession)}) AS n_slices"
        ),
    )
    lang_stats = lang_totals.join(
        vocab_counts.groupBy("lang").agg(count_distinct("term").alias("n_terms")),
        "lang",
        "left",
    )
    groups = Lookup(lang_stats.fillna({"n_terms": 0})).join(
        numbered_groups, ["lang"], row_key="source"
    )
    return groups.withColumns(
        {"number": col("number") - 1, "baseline": smoothing.share("0", "group_total")}
    )


def _compute_pairwise_distances(
    postings: DataFrame, groups: Lookup, block_groups: int
) -> DataFrame:
    """Compute the distance (``value``) from each group to every other source (``item``) in its language.

    Postings are hash-partitioned into slices by term. Each group's baseline is replicated to every slice as a
    posting with a null term.
    """
    ship_package(postings.sparkSession)
    common_columns = ["lang", "number", "n_blocks", "n_terms"]
    entries = postings.selectExpr(
        *common_columns, "pmod(xxhash64(term), n_slices) AS slice", "term", "p"
    ).union(
        groups.frame.selectExpr(
            *common_columns,
            "explode(sequence(0L, n_slices - 1))",
            "string(NULL)",
            "baseline",
        )
    )
    block_expr = f"number div {block_groups}"
    replicated = entries.withColumn(
        "other", expr("explode(sequence(0L, n_blocks - 1))")
    )
    tiles = replicated.selectExpr(
        "*",
        f"least({block_expr}, other) AS block",
        f"greatest({block_expr}, other) AS peer_block",
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_distances(tile, block_groups)

    partial_distances = (
        repartition_evenly(tiles.drop("other", "n_blocks"), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            process_tile, "lang string, number long, first_peer long, parts array<long>"
        )
    )
    cells = partial_distances.selectExpr(
        "*", "posexplode(parts) AS (place, part)"
    ).withColumn("peer", expr("first_peer + place"))
    distances = (
        cells.where("number < peer")
        .groupBy("lang", "number", "peer")
        .agg(F.sum("part").alias("value"))
    )
    symmetric_distances = pin(
        distances.selectExpr(
            "lang", "stack(2, number, peer, peer, number) AS (number, peer)", "value"
        )
    )
    source_distances = groups.select(*_GROUP_KEYS, "number").join(
        symmetric_distances, ["lang", "number"], row_key="peer"
    )
    peers = groups.select(
        "lang", col("number").alias("peer"), col("source").alias("item")
    )
    return peers.join(source_distances, ["lang", "peer"], row_key="number")


def _compute_tile_distances(tile: pa.Table, block_groups: int) -> pa.Table:
    """Compute partial distances over a tile's terms, from each group in its first block to each in its second."""
    lang, block, peer_block, slice_id, n_terms = (
        tile[name][0].as_py() for name in (*_TILE_KEYS, "n_terms")
    )
    blocks, row_indices = np.divmod(tile["number"].to_numpy(), block_groups)
    terms = (
        pc.dictionary_encode(tile["term"].combine_chunks())
        .indices.fill_null(-1)
        .to_numpy()
    )
    frequencies = tile["p"].to_numpy()

    def build_sparse_rows(block_id: int) -> SparseRows:
        is_baseline = (blocks == block_id) & (terms < 0)
        is_posting = (blocks == block_id) & (terms >= 0)
        baselines = frequencies[is_baseline][np.argsort(row_indices[is_baseline])]
        return SparseRows.of(
            baselines,
            row_indices[is_posting],
            terms[is_posting],
            frequencies[is_posting],
        )

    rows = build_sparse_rows(block)
    peers = build_sparse_rows(peer_block)
    partial_distances = compute_distance_corrections(rows, peers)
    if slice_id == 0:
        partial_distances += n_terms * abs(rows.baselines[:, None] - peers.baselines)
    return pa.table(
        {
            "lang": pa.repeat(lang, len(partial_distances)),
            "number": block * block_groups + np.arange(len(partial_distances)),
            "first_peer": np.full(len(partial_distances), peer_block * block_groups),
            "parts": list(partial_distances),
        }
    )


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return df.select(
        *_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
