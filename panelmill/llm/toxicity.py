"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The kernel counts shared subsequences, so an insult is still recognised with characters inserted into it. The Nystroem
approximation reduces training to a linear SVM, and its landmarks collapse into a single weight table for inference.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from panelmill.functions.expressions import column
from panelmill.llm.kernels.arrays import chunk_texts
from panelmill.llm.kernels.insults import ToxicityScorer, ToxicityModel, fit_texts
from panelmill.llm.support.rows import sanitize_text
from panelmill.llm.support.training import fit_and_release_memory, sample_labelled_texts
from panelmill.runtime.workers import ship_package

DECISION_THRESHOLD = 0.5


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 3200,
    max_bytes: int = 10 << 20,
    n_landmarks: int = 512,
    cost: float = 4.0,
) -> ToxicityModel:
    """Train the SVM on sentences from a sample of labelled texts, capped at `max_examples` and `max_bytes`.

    `labels` marks ids in `docs` as toxic (true or non-zero) or clean. The texts may be sentences or documents.
    Null labels and null ids are ignored, and examples are deduplicated. Without a toxic example, the model scores
    everything 0. `cost` is the SVM's C parameter, which trades off training errors against the margin.
    """
    texts = docs.select(
        column(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    binary_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).cast("boolean").alias("label"),
    )

    def fit() -> ToxicityModel:
        sample = sample_labelled_texts(
            texts, binary_labels, max_examples, max_bytes
        ).to_pydict()
        return fit_texts(sample["text"], sample["label"], n_landmarks, cost)

    return fit_and_release_memory(fit)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label, which is 1 if the score is at least 0.5.

    Every word is scored regardless of text length, and the maximum is used, so harmless text around an insult never
    lowers the score. Null and empty texts, and those without letters or digits, score 0. The score depends only on
    the text, so duplicate rows get the same score. No shuffle is required.
    """
    ship_package(docs.sparkSession)
    scored = docs.withColumn("score", _score(model, text_column))
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return the original rows that score below `threshold`. Null and empty texts are kept."""
    ship_package(docs.sparkSession)
    return docs.where(_score(model, text_column) < threshold)


def _score(model: ToxicityModel, text_column: str) -> Column:
    if not model.landmarks:
        return lit(0.0)

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _get_cached_scorer(model)
        for texts in batches:
            for chunk in chunk_texts(texts):
                yield pa.array(scorer.scores(texts[chunk].to_pylist()))

    return toxicity(sanitize_text(text_column))


@lru_cache(maxsize=1)
def _get_cached_scorer(model: ToxicityModel) -> ToxicityScorer:
    """Return one scorer per Python worker, so its internal cache is reused across tasks."""
    return ToxicityScorer(model)
