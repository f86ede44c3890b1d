"""Extract the main text of web pages by classifying text blocks with a decision tree.

Each page is split into a flat list of text blocks. A block's features are the word count and link density of the
block and its two neighbours, plus its markup context. The tree is trained on a small set of labelled pages and
applied in the task that reads each page, so no text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, count, length

from panelmill.llm.kernels.arrays import chunk_texts
from panelmill.llm.kernels.html_blocks import FEATURES, text_blocks
from panelmill.llm.support.rows import sanitize_text
from panelmill.runtime.scratch import new_folder, checkpoint_and_measure
from panelmill.runtime.workers import ship_package

_LEAF = -1
_THRESHOLDS_PER_FEATURE = 128
_LABELLED_BLOCKS_SCHEMA = pa.schema(
    {"features": pa.list_(pa.float64()), "label": pa.float64()}
)


@dataclass(frozen=True)
class BlockTree:
    """A decision tree over `FEATURES`, with one entry per node and the root first. The default keeps every block.

    A block goes ``left`` if its ``feature`` is at most the ``threshold``. ``keeps`` is true for main-text leaves.
    """

    feature: tuple[int, ...] = (_LEAF,)
    threshold: tuple[float, ...] = (0.0,)
    left: tuple[int, ...] = (_LEAF,)
    right: tuple[int, ...] = (_LEAF,)
    keeps: tuple[bool, ...] = (True,)

    def decide(self, features: np.ndarray) -> np.ndarray:
        """Predict whether each feature row is main text."""
        feature, threshold, left, right = map(
            np.array, (self.feature, self.threshold, self.left, self.right)
        )
        nodes = np.zeros(len(features), np.int64)
        while len(pending := np.flatnonzero(left[nodes] != _LEAF)):
            node = nodes[pending]
            nodes[pending] = np.where(
                features[pending, feature[node]] <= threshold[node],
                left[node],
                right[node],
            )
        return np.array(self.keeps)[nodes]

    def main_texts(self, pages: list[str]) -> list[str]:
        """Return the main text of each page, with one line per retained block."""
        parsed = list(map(text_blocks, pages))
        features = np.array(
            list(chain.from_iterable(rows for _, rows in parsed)), np.float64
        ).reshape(-1, len(FEATURES))
        predictions = iter(self.decide(features).tolist())
        return [
            "\n".join(compress(texts, list(islice(predictions, len(texts)))))
            for texts, _ in parsed
        ]


def extract_labelled_blocks(
    pages: DataFrame, html_column: str = "html", text_column: str = "main_text"
) -> DataFrame:
    """Return one row per block with ``features`` and a ``label``: 1 if it is a line of the main text, else 0."""
    ship_package(pages.sparkSession)

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, main_text in zip(*batch.to_pydict().values()):
                lines = {" ".join(line.split()) for line in main_text.split("\n")}
                texts, features = text_blocks(html)
                rows = [list(map(float, row)) for row in features]
                yield pa.record_batch(
                    [rows, [float(text in lines) for text in texts]],
                    _LABELLED_BLOCKS_SCHEMA,
                )

    examples = pages.select(
        sanitize_text(html_column).alias("html"),
        sanitize_text(text_column).alias("main_text"),
    )
    return examples.mapInArrow(label_blocks, "features array<double>, label double")


def train_extractor(
    pages: DataFrame,
    html_column: str = "html",
    text_column: str = "main_text",
    max_depth: int = 8,
    min_leaf: int = 12,
) -> BlockTree:
    """Train the tree on pages and their main text (one line per block), e.g. from `layouts.generate_labelled_pages`.

    Null HTML yields no blocks, and a null main text labels all of a page's blocks as boilerplate. Pages are not
    deduplicated. If there are no blocks, the tree keeps everything. Only the tree's nodes are collected to the driver.
    """
    spark = pages.sparkSession
    blocks, metrics = checkpoint_and_measure(
        extract_labelled_blocks(pages, html_column, text_column), n_rows=count("*")
    )
    if not metrics["n_rows"]:
        return BlockTree()
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        maxBins=_THRESHOLDS_PER_FEATURE,
        impurity="entropy",
        seed=0,
    )
    model_path = new_folder(spark, "block-tree")
    classifier.fit(blocks.withColumn("features", array_to_vector("features"))).save(
        model_path
    )
    nodes = spark.read.parquet(f"{model_path}/data").selectExpr(
        "id",
        "split.featureIndex",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
        "leftChild",
        "rightChild",
        "prediction = 1",
    )
    return BlockTree(*zip(*(node[1:] for node in sorted(nodes.collect()))))


def extract_main_text(
    pages: DataFrame, tree: BlockTree, html_column: str = "html"
) -> DataFrame:
    """Add ``text``, the retained blocks joined by newlines, and its length ``n_chars`` to each row.

    See `kernels.html_blocks.text_blocks` for the definition of a block. The full HTML is parsed, however long or
    malformed. Null or empty pages, and pages without main text, give an empty string. Pages are processed
    independently, so duplicate rows get the same text. Existing ``text`` and ``n_chars`` columns are overwritten.
    """
    ship_package(pages.sparkSession)

    @arrow_udf("string")
    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in batches:
            for chunk in chunk_texts(html_batch):
                yield pa.array(
                    tree.main_texts(html_batch[chunk].to_pylist()), pa.string()
                )

    extracted = pages.withColumn("text", extract_text(sanitize_text(html_column)))
    return extracted.withColumn("n_chars", length("text").cast("long"))
