"""Choropleth maps."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, log, struct

from panelmill.functions.expressions import column
from panelmill.functions.numbers import finite_or_null
from panelmill.operators.statistics import value_range

Range = tuple[float | None, float | None]


def _apply_scale(name: str, log_maps: Collection[str]) -> Column:
    return log(finite_or_null(name)) if name in log_maps else finite_or_null(name)


def compute_map_ranges(
    values: DataFrame, map_names: Sequence[str], log_maps: Collection[str] = ()
) -> dict[str, Range]:
    """Return the minimum and maximum of each map, after log-transforming those in `log_maps`."""
    return value_range(
        values.select(
            *[_apply_scale(name, log_maps).alias(name) for name in map_names]
        ),
        map_names,
    )


def compute_choropleth_values(
    geo: DataFrame,
    map_names: Sequence[str],
    log_maps: Collection[str] = (),
    bounds_from: str | None = None,
    ranges: Mapping[str, Range] | None = None,
) -> DataFrame:
    """Unpivot to one row per shape and map, with ``map_name``, ``value``, ``is_missing`` and ``colour_position``.

    `geo` has one row per shape and one value column per map; other columns are passed through. The colour
    position is min-max scaled to [0, 1] per map. If `bounds_from` names a log-scale map, all log-scale maps use
    its range instead, without clipping. The position is null if the scaled value is undefined or the range has
    zero width. Pass `ranges` from `compute_map_ranges` on a table without geometry to avoid computing `geo` twice.
    """
    if bounds_from is not None and bounds_from not in log_maps:
        raise ValueError(
            f"Shared bounds must come from a logarithmic map, not from {bounds_from!r}"
        )
    ranges = ranges or compute_map_ranges(geo, map_names, log_maps)

    def build_map_struct(name: str) -> Column:
        low, high = ranges[bounds_from if bounds_from and name in log_maps else name]
        has_range = low is not None and low < high
        position = (
            (_apply_scale(name, log_maps) - low) / (high - low)
            if has_range
            else lit(None).cast("double")
        )
        return struct(
            lit(name).alias("map_name"),
            finite_or_null(name).alias("value"),
            finite_or_null(name).isNull().alias("is_missing"),
            position.alias("colour_position"),
        )

    passthrough_cols = [column(name) for name in geo.columns if name not in map_names]
    return geo.select(
        *passthrough_cols, inline(array(*map(build_map_struct, map_names)))
    )
