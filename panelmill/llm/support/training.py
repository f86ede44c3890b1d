"""Bounded, deterministic sampling of labelled texts for classifier training."""

import ctypes
import pickle
from collections.abc import Callable
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, xxhash64

from panelmill.operators.lookup import Lookup
from panelmill.runtime.frames import local_frame
from panelmill.runtime.scratch import pin


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to `max_rows` distinct (``text``, ``label``) examples, totalling at most `max_bytes` of text.

    `texts` has ``id`` and ``text``; `labels` has ``id`` and ``label``. Rows with a null id or label are ignored.
    The sample is stratified into roughly equal shares per label, so rare labels are included in full. Sampling is
    done on the ids, and only the sampled texts are shuffled. Texts are never truncated.
    """
    labels = labels.dropna()
    label_counts = Lookup(labels.groupBy("label").agg(count("*").alias("n_labelled")))
    draws = label_counts.join(labels, ["label"], row_key="id").selectExpr(
        "id", "label", f"(xxhash64(id) >>> 11) / {1 << 53} * n_labelled AS draw"
    )
    # A label's nth lowest draw is about n, so much higher draws can be filtered out before the single top-k task.
    sampled = broadcast(
        draws.where(f"draw < {2 * max_rows + 100}")
        .orderBy("draw", "id", "label")
        .limit(max_rows)
    )
    deduplicated = (
        texts.join(sampled, "id")
        .groupBy("label", "text")
        .agg(F.min("draw").alias("draw"))
    )
    examples = pin(deduplicated.withColumn("example", xxhash64("label", "text")))

    selected, remaining_bytes = [], max_bytes
    lengths = (
        examples.select("example", "draw", octet_length("text"))
        .orderBy("draw", "example")
        .limit(max_rows)
    )
    for example_id, _, n_bytes in lengths.collect():
        if n_bytes <= remaining_bytes:
            selected.append((example_id,))
            remaining_bytes -= n_bytes
    selected_df = broadcast(local_frame(texts.sparkSession, selected, "example long"))
    return (
        examples.join(selected_df, "example", "left_semi")
        .toArrow()
        .sort_by("example")
        .select(["text", "label"])
    )


def fit_and_release_memory[Model](fit: Callable[[], Model]) -> Model:
    """Call `fit`, release the memory used by its training sample, and return the model.

    The model is copied via pickle because its strings are scattered across the heap, and each would keep a whole
    allocator arena from being freed.
    """
    serialized = pickle.dumps(fit())
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available, and only needed, on glibc.
    with suppress(AttributeError, OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)
    return pickle.loads(serialized)
