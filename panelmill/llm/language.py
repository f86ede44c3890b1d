"""Two-stage language identification: predict the family, then run pairwise classifiers between its languages."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from panelmill.functions.expressions import column
from panelmill.llm.kernels.arrays import chunk_texts
from panelmill.llm.kernels.languages import LanguageModel, fit_languages
from panelmill.llm.support.rows import sanitize_text, with_struct_fields
from panelmill.llm.support.training import sample_labelled_texts
from panelmill.runtime.workers import ship_package

# ISO 639 codes of easily confused languages, grouped by family.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indic": ("as", "bn", "hi", "mr", "ne"),
    "malayic": ("id", "ms"),
}


def train_language_model(
    examples: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_examples: int = 1600,
    max_bytes: int = 16 << 20,
    hash_bits: int = 13,
    cost: float = 4.0,
) -> LanguageModel:
    """Train the SVMs on a sample of at most `max_examples` texts and `max_bytes`, balanced across languages.

    The id is only used for sampling. Rows with a null id, a null language or no letters are ignored, and examples
    are deduplicated. With no training examples, the model always predicts ``und``.
    """
    ids = column(id_column).alias("id")
    texts = examples.select(ids, sanitize_text(text_column).alias("text"))
    labels = examples.select(ids, column(language_column).cast("string").alias("label"))
    sample = sample_labelled_texts(texts, labels, max_examples, max_bytes)
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    return fit_languages(
        sample["text"].to_pylist(),
        sample["label"].to_pylist(),
        family_by_language,
        hash_bits,
        cost,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to each row, based on the n-grams of its full text.

    Texts that are null or contain no letters get ``und`` with score 0. Predictions depend only on the text, so
    duplicate rows get the same result. Ties between languages are broken alphabetically. No shuffle is required.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts, bytes_per_row=1 << model.hash_bits):
                languages, scores = model.predict(texts[chunk].to_pylist())
                yield pa.StructArray.from_arrays(
                    [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
                )

    return with_struct_fields(
        docs, predict_language(sanitize_text(text_column)), ["lang_pred", "score"]
    )
