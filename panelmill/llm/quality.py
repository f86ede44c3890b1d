"""Quality rules in SQL functions alone: signals within a text, and lines that repeat across a host's documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from panelmill.functions.expressions import column, let
from panelmill.llm.support.rows import KeyedTable, temp_column_name, sanitize_text
from panelmill.operators.lookup import Lookup
from panelmill.runtime.scratch import pin

WINDOW_WORDS = 5
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """What a document must meet.

    Attributes:
        min_words: The fewest words, both before and after frequent lines are removed.
        max_repeat_percent: The most words, in percent, that may lie in windows that repeat within the text.
        max_line_documents: A line is frequent if more documents of its host have it than this,
        max_line_share: and more than this share of them.
        max_removed_percent: A document is depleted if it loses more of its words than this to frequent lines.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 3
    max_line_share: float = 0.005
    max_removed_percent: int = 70


def apply_quality_rules(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host: Column | str = "source",
) -> DataFrame:
    """Every row with its signals, its text without the host's frequent lines, and a verdict.

    The signals are those of `text_signals`; ``base_failed`` says that they alone rule the text out. Lines are
    compared in lower case, with every number as 0 and white space evened out, and a document counts once for a
    line however often it has it. ``clean_text`` lacks the frequent lines, which ``n_removed_lines`` and
    ``n_removed_words`` count. A document that lost too much is ``depleted``. It is ``kept`` if neither holds.

    Null and empty texts have no words and fail. Blank lines are never removed. Rows with a null host share one
    host. A host's rows with the very same text count as one document, whatever their ids, so being copied often
    doesn't turn a text into boilerplate; each row still gets its result. A count that equals a limit is within it.
    Texts are shuffled only if ``clean_text`` or the text itself is selected.
    """
    keyed = KeyedTable(docs, id_column)
    text = sanitize_text(text_column)
    outlines = pin(
        keyed.select(
            host=xxhash64(column(host)),
            content=xxhash64(text),
            lines=_summarize_lines(text),
        )
    )
    signals = temp_column_name()
    removed = temp_column_name()
    removals = _find_frequent_lines(outlines, limits).select(
        "key", struct("numbers", "n_words").alias(removed)
    )
    rows = keyed.attach(removals, **{signals: compute_text_signals(text)})

    n_words = col(signals)["n_words"]
    numbers = col(removed)["numbers"]
    n_removed = zeroifnull(col(removed)["n_words"])
    too_repetitive = (
        100 * col(signals)["n_repeat_words"] > limits.max_repeat_percent * n_words
    )
    base_failed = (n_words < limits.min_words) | too_repetitive
    lost_most = 100 * n_removed > limits.max_removed_percent * n_words
    depleted = (n_removed > 0) & (lost_most | (n_words - n_removed < limits.min_words))
    results = {
        **{name: col(signals)[name] for name in SIGNALS},
        "base_failed": base_failed,
        "kept": ~base_failed & ~depleted,
        "n_removed_lines": coalesce(array_size(numbers), lit(0)).cast("long"),
        "n_removed_words": n_removed,
        "depleted": depleted,
        "clean_text": when(numbers.isNull(), text).otherwise(
            _remove_lines(text, numbers)
        ),
    }
    return rows.withColumns(results).drop(signals, removed)


def compute_text_signals(text: Column) -> Column:
    """A struct of counts over a non-null text, whose words lie between ASCII white space.

    ``word_chars`` are the code points in words and ``n_symbols`` the characters of ``#*$%&|<>``. ``n_dup_lines``
    are lines with a word that equal an earlier line. ``n_repeat_words`` lie in a window of five words that the
    text has more than once, the first time included.
    """

    def counts(whole: Column, words: Column) -> Column:
        worded_lines = F.filter(
            split(whole, "\n"), lambda line: line.rlike(_WORD_PATTERN)
        )
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(whole, lit(_SYMBOL_PATTERN)),
            let(worded_lines, lambda lines: size(lines) - size(array_distinct(lines))),
            when(size(words) > WINDOW_WORDS, _count_repeated_words(words)).otherwise(0),
        )
        return struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(SIGNALS, values, strict=True)
            ]
        )

    return let(
        text, lambda whole: let(_words(whole), lambda words: counts(whole, words))
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together. Distinct hashes prove sooner that a text has none."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def window(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["words"].isin(
                get(ordered, at - 1)["words"], get(ordered, at + 1)["words"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def n_covered(repeated: Column) -> Column:
        added = transform(
            repeated,
            lambda start, at: least(start - get(repeated, at - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(added, lit(0), lambda total, count: total + count)

    def entry_at(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    n_distinct = size(
        array_distinct(transform(starts, lambda start: xxhash64(*window(start))))
    )
    exact = let(
        let(sort_array(transform(starts, entry_at)), repeated_starts), n_covered
    )
    return when(n_distinct == size(words) - WINDOW_WORDS + 1, 0).otherwise(exact)


def _summarize_lines(text: Column) -> Column:
    """The ``number``, normalised hash and ``n_words`` of each line that has a word."""

    def describe(line: Column, number: Column) -> Column:
        def fields(words: Column) -> Column:
            return struct(
                number.alias("number"),
                xxhash64(words).alias("line"),
                size(words).alias("n_words"),
            )

        return let(_words(line), fields)

    lines = split(regexp_replace(lower(text), "[0-9]+", "0"), "\n")
    return F.filter(transform(lines, describe), lambda line: line["n_words"] > 0)


def _find_frequent_lines(outlines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Per ``key`` that has frequent lines: their ascending ``numbers`` and their ``n_words``."""
    documents = pin(
        outlines.select(
            "host", "content", array_distinct("lines.line").alias("lines")
        ).distinct()
    )
    hosts = documents.groupBy("host").agg(F.count("*").alias("n_host_documents"))
    distinct_lines = documents.select("host", explode("lines").alias("line"))
    repeated = (
        distinct_lines.groupBy("host", "line")
        .count()
        .where(col("count") > limits.max_line_documents)
    )
    large_hosts = Lookup(
        hosts.where(col("n_host_documents") > limits.max_line_documents)
    )
    frequent = large_hosts.join(pin(repeated), ["host"], row_key="line").where(
        col("count") > limits.max_line_share * col("n_host_documents")
    )
    lines = outlines.select("key", "host", inline("lines"))
    removed = Lookup(frequent.select("host", "line")).join(
        lines, ["host", "line"], row_key="key"
    )
    return removed.groupBy("key").agg(
        sort_array(collect_list("number")).alias("numbers"),
        F.sum("n_words").alias("n_words"),
    )


def _remove_lines(text: Column, numbers: Column) -> Column:
    def stretches(lines: Column) -> Column:
        firsts = array_prepend(transform(numbers, lambda number: number + 1), 0)
        stops = array_append(numbers, size(lines))
        return zip_with(
            firsts, stops, lambda first, stop: F.slice(lines, first + 1, stop - first)
        )

    return array_join(flatten(let(split(text, "\n"), stretches)), "\n")
