"""Case-insensitive text search for any number of literal phrases.

A regular expression tries each alternative at every character. The Aho-Corasick (1975) automaton reads each
character once, regardless of the number of phrases. It is built on the executors, and no text is shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, inline_outer, make_valid_utf8

from panelmill.functions.expressions import column
from panelmill.operators.filters import search_any
from panelmill.runtime.workers import ship_package

# Up to this many phrases, a regex search in the JVM is faster than transferring the text to a Python UDF.
FEW_PHRASES = 8

_Matches = Iterator[tuple[int, list[str]]]


def search_phrases(df: DataFrame, name: str, phrases: Sequence[str]) -> DataFrame:
    """Keep rows whose text contains any of the phrases, like `search_any` for literals. Null text never matches."""
    if len(phrases) <= FEW_PHRASES:
        return search_any(df, name, list(map(re.escape, phrases)))
    if "" in phrases:
        return df.where(column(name).isNotNull())
    ship_package(df.sparkSession)
    return df.where(
        _apply_phrase_search(
            name,
            phrases,
            lambda matches: next(matches, None) is not None,
            "boolean",
            pa.bool_(),
        )
    )


def count_phrases(df: DataFrame, name: str, phrases: Sequence[str]) -> DataFrame:
    """Return one row per input row and matching ``phrase``, with ``n_occurrences`` including overlapping matches.

    Phrases that differ only in case get separate rows. Phrases are deduplicated, and the empty phrase is ignored.
    """
    ship_package(df.sparkSession)

    def count_matches(matches: _Matches) -> list[dict]:
        counts = defaultdict(int)
        for _, case_variants in matches:
            for phrase in case_variants:
                counts[phrase] += 1
        return [
            {"phrase": phrase, "n_occurrences": count}
            for phrase, count in counts.items()
        ]

    entry_type = pa.struct({"phrase": pa.string(), "n_occurrences": pa.int64()})
    phrase_counts = _apply_phrase_search(
        name,
        phrases,
        count_matches,
        "array<struct<phrase: string, n_occurrences: long>>",
        pa.list_(entry_type),
    )
    return df.select("*", inline_outer(phrase_counts)).where("phrase IS NOT NULL")


def _folded(texts: pa.Array) -> list[str]:
    """Case-fold by uppercasing and then lowercasing each character, as Java's case-insensitive regexes do."""
    return pc.utf8_lower(pc.utf8_upper(texts.fill_null(""))).to_pylist()


def _apply_phrase_search(
    name: str,
    phrases: Sequence[str],
    reduce_matches: Callable[[_Matches], object],
    sql_type: str,
    arrow_type: pa.DataType,
) -> Column:
    unique_phrases = sorted(set(phrases) - {""})

    @arrow_udf(sql_type)
    def phrase_search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for key, phrase in zip(
            _folded(pa.array(unique_phrases, pa.string())), unique_phrases
        ):
            automaton.add_word(key, [*automaton.get(key, []), phrase])
        automaton.make_automaton()
        for texts in batches:
            matches = (
                automaton.iter(text) if unique_phrases else iter(())
                for text in _folded(texts)
            )
            yield pa.array(list(map(reduce_matches, matches)), arrow_type)

    return phrase_search(make_valid_utf8(column(name)))
