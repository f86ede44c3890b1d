"""Panel data stored as a sparse wide table with indicator metadata."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    explode_outer,
    expr,
    flatten,
    get,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    transform,
    transform_keys,
)

from panelmill.functions.expressions import column, let, typed_literal, quoted
from panelmill.operators.columns import project_columns, with_expensive_column
from panelmill.operators.joins import merge_sources
from panelmill.runtime.frames import local_frame
from panelmill.runtime.scratch import pin

# An indicator whose name contains this sign is a share. All others are levels, which are interpreted on a log scale.
SHARE_SIGN = "%"

CELLS = "cells"

# Maximum number of indicators that get one conditional sum each. Above this, the ordinal comparisons cost too much.
_MAX_SEPARATE_SUMS = 48


@dataclass(frozen=True)
class Indicator:
    """A named series from one source."""

    source: str
    name: str

    @property
    def is_share(self) -> bool:
        return SHARE_SIGN in self.name


@dataclass(frozen=True)
class Panel:
    """A table of indicator values with one row per entity, or per entity and period.

    An indicator's ``ordinal`` is its zero-based index in `indicators`. Each row stores its non-null values in `CELLS`,
    a sparse map keyed by ordinal. This keeps query plan size independent of the number of indicators, supports names
    that would be ambiguous as Spark columns, and avoids shuffling or storing empty cells.
    """

    frame: DataFrame
    indicators: tuple[Indicator, ...]

    @classmethod
    def from_columns(
        cls, wide_df: DataFrame, indicators: Sequence[Indicator]
    ) -> "Panel":
        """Build a panel from a wide table whose trailing columns hold the indicator values as doubles."""
        names = list(map(quoted, wide_df.columns))
        id_columns = names[: len(names) - len(indicators)]
        value_columns = names[len(names) - len(indicators) :]
        packed = wide_df.selectExpr(
            *id_columns,
            f"cast(array({', '.join(value_columns)}) AS array<double>) AS {CELLS}",
        )
        return cls.from_arrays(packed, indicators)

    @classmethod
    def from_arrays(cls, df: DataFrame, indicators: Sequence[Indicator]) -> "Panel":
        """Build a panel from a table whose `CELLS` column is an array in the format returned by `dense`."""
        entries = arrays_zip(
            typed_literal(list(range(len(indicators))), "array<int>").alias("ordinal"),
            CELLS,
        )
        sparse_cells = map_from_entries(
            F.filter(entries, lambda entry: entry[CELLS].isNotNull())
        )
        return cls(with_expensive_column(df, CELLS, sparse_cells), tuple(indicators))

    @classmethod
    def from_values(cls, values: DataFrame, indicators: Sequence[Indicator]) -> "Panel":
        """Build a panel from the long format returned by `values`.

        Each panel row has at most one value per ordinal, so group size is bounded by the number of indicators.
        """
        id_columns = [
            name for name in values.columns if name not in ("ordinal", "value")
        ]
        entries = "collect_list(if(value IS NULL, NULL, struct(ordinal, value)))"
        df = values.groupBy(*map(column, id_columns)).agg(
            expr(f"map_from_entries(sort_array({entries})) AS {CELLS}")
        )
        return cls(df, tuple(indicators))

    @classmethod
    def from_sums(cls, values: DataFrame, indicators: Sequence[Indicator]) -> "Panel":
        """Build a panel as in `from_values`, summing any number of values per cell.

        Narrow panels use conditional aggregation, which needs one shuffle. Grouping by cell needs two larger ones.
        """
        id_columns = [
            column(name) for name in values.columns if name not in ("ordinal", "value")
        ]
        if not 0 < len(indicators) <= _MAX_SEPARATE_SUMS:
            return cls.from_values(
                values.groupBy(*id_columns, "ordinal").agg(expr("sum(value) AS value")),
                indicators,
            )
        sums = [
            expr(f"sum(if(ordinal = {i}, value, NULL)) AS _sum_{i}")
            for i in range(len(indicators))
        ]
        return cls.from_columns(values.groupBy(*id_columns).agg(*sums), indicators)

    @classmethod
    def from_cells(cls, cells: DataFrame, indicators: Sequence[Indicator]) -> "Panel":
        """Build a panel from the long format returned by `cells`, keeping only the given indicators."""
        return cls.from_values(encode_indicators(cells, indicators), indicators)

    @property
    def id_columns(self) -> list[str]:
        """The columns that identify or describe a row."""
        return [name for name in self.frame.columns if name != CELLS]

    def with_frame(self, frame: DataFrame) -> "Panel":
        """Return a panel with the same indicators, backed by a DataFrame derived from this one."""
        return Panel(frame, self.indicators)

    def pinned(self) -> "Panel":
        """Checkpoint the panel so that plans that read it several times do not recompute it."""
        return self.with_frame(pin(self.frame))

    def with_values(self) -> "Panel":
        """Drop rows whose cells are all empty."""
        return self.with_frame(self.frame.where(size(CELLS) > 0))

    def without_empty_indicators(
        self, among: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> "Panel":
        """Drop indicators that are null in every row. This triggers a scan of the panel.

        `among` selects the rows to consider by their id columns. Its input has no values, so a join there is cheap.
        """
        ordinals = map_keys(map_filter(CELLS, lambda _, value: value.isNotNull()))
        ordinals_df = among(self.frame.withColumn(CELLS, ordinals)).select(
            explode_outer(CELLS).alias("ordinal")
        )
        non_empty = sorted(
            row.ordinal for row in ordinals_df.dropna().distinct().collect()
        )
        return self._picked(
            non_empty, [self.indicators[ordinal] for ordinal in non_empty]
        )

    def only(self, predicate: Callable[[Indicator], bool]) -> "Panel":
        """Select the indicators that satisfy `predicate`, keeping all rows."""
        selected = [
            ordinal
            for ordinal, indicator in enumerate(self.indicators)
            if predicate(indicator)
        ]
        return self._picked(
            selected, [self.indicators[ordinal] for ordinal in selected]
        )

    def arranged(self, indicators: Sequence[Indicator]) -> "Panel":
        """Reindex to exactly the given indicators, keeping all rows. Indicators not in the panel are empty."""
        ordinals = {
            indicator: ordinal for ordinal, indicator in enumerate(self.indicators)
        }
        return self._picked(
            [ordinals.get(indicator) for indicator in indicators], indicators
        )

    def beside(self, other: "Panel", on: Sequence[str]) -> "Panel":
        """Inner join with `other`, appending its indicators after this panel's."""
        merged = merge_sources(
            [self.frame, other.frame.withColumnRenamed(CELLS, "_more")], on
        )
        cells = map_concat(
            CELLS,
            transform_keys("_more", lambda ordinal, _: ordinal + len(self.indicators)),
        )
        return Panel(
            merged.withColumn(CELLS, cells).drop("_more"),
            self.indicators + other.indicators,
        )

    def value_of(self, indicator: Indicator) -> Column:
        """Return a column of the indicator's values, or nulls if it is not in the panel."""
        return (
            col(CELLS)[self.indicators.index(indicator)]
            if indicator in self.indicators
            else expr("double(NULL)")
        )

    def dense(self) -> Column:
        """Return a dense array with a value or null per indicator, for transformations that need no shuffle."""
        sentinel = expr(
            f"named_struct('key', {len(self.indicators)}, 'value', double(NULL))"
        )

        def densify(cells: Column) -> Column:
            def pad_with_nulls(cell: Column, index: Column) -> Column:
                gap = cell["key"] - coalesce(get(cells, index - 1)["key"] + 1, lit(0))
                return array_append(
                    array_repeat(expr("double(NULL)"), gap), cell["value"]
                )

            return F.slice(
                flatten(transform(cells, pad_with_nulls)), 1, len(self.indicators)
            )

        return let(sort_array(array_append(map_entries(CELLS), sentinel)), densify)

    def titled(self) -> DataFrame:
        """Return a wide DataFrame for export, with one column named after each indicator."""
        values = ", ".join(
            f"{CELLS}[{ordinal}]" for ordinal in range(len(self.indicators))
        )
        # Spark map lookups are linear scans, so one lookup per column would be quadratic in the number of indicators.
        dense_df = with_expensive_column(self.frame, CELLS, self.dense())
        wide_df = dense_df.selectExpr(
            *map(quoted, self.id_columns), f"struct({values}) AS {CELLS}"
        )
        column_names = [
            *self.id_columns,
            *(indicator.name for indicator in self.indicators),
        ]
        return wide_df.selectExpr(*map(quoted, self.id_columns), f"{CELLS}.*").toDF(
            *column_names
        )

    def values(self) -> DataFrame:
        """Return one row per non-null cell, with the id columns, ``ordinal`` and ``value``."""
        exploded = self.frame.selectExpr(
            *map(quoted, self.id_columns), f"explode_outer({CELLS}) AS (ordinal, value)"
        )
        return exploded.where("value IS NOT NULL")

    def cells(self) -> DataFrame:
        """Return the panel in long format, with the id columns, ``source``, ``indicator`` and ``value``."""
        decoded = decode_ordinals(self.values(), self.indicators)
        return project_columns(
            decoded, [*self.id_columns, "source", "indicator", "value"]
        )

    def _picked(
        self, ordinals: list[int | None], indicators: Sequence[Indicator]
    ) -> "Panel":
        old_to_new = {old: new for new, old in enumerate(ordinals)}
        new_ordinals = [old_to_new.get(old) for old in range(len(self.indicators))]
        if new_ordinals == list(range(len(new_ordinals))):
            return Panel(self.frame, tuple(indicators))
        ordinal_lookup = typed_literal(new_ordinals, "array<int>")
        selected_cells = map_filter(
            CELLS, lambda old, _: get(ordinal_lookup, old).isNotNull()
        )
        cells = transform_keys(selected_cells, lambda old, _: get(ordinal_lookup, old))
        return Panel(self.frame.withColumn(CELLS, cells), tuple(indicators))


def make_indicators(source: str, names: Iterable[str]) -> tuple[Indicator, ...]:
    return tuple(Indicator(source, name) for name in names)


def encode_indicators(cells: DataFrame, indicators: Iterable[Indicator]) -> DataFrame:
    """Replace ``source`` and ``indicator`` with their ``ordinal``, keeping only the given indicators."""
    mapping_rows = [
        (item.source, item.name, ordinal) for ordinal, item in enumerate(indicators)
    ]
    ordinals = local_frame(
        cells.sparkSession, mapping_rows, "source string, indicator string, ordinal int"
    )
    return cells.join(broadcast(ordinals), ["source", "indicator"]).drop(
        "source", "indicator"
    )


def decode_ordinals(df: DataFrame, indicators: Iterable[Indicator]) -> DataFrame:
    """Add the ``source`` and ``indicator`` for each row's ``ordinal``.

    Grouping by ordinal and decoding afterwards avoids shuffling long names.
    """
    indicator_lookup = typed_literal(
        list(map(asdict, indicators)), "array<struct<source:string, name:string>>"
    )
    indicator = get(indicator_lookup, "ordinal")
    return df.withColumns(
        {"source": indicator["source"], "indicator": indicator["name"]}
    )
