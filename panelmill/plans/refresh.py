"""Incrementally refresh a study's stored stages with data that has landed since they were built.

Each stage tracks its ingested files, so a file is processed once regardless of when it lands. New values are merged
into the affected year partitions, and the cross-section is recomputed for the affected countries.
A stage is fully rebuilt only if a catalog has changed, or an ingested file was modified or deleted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, lit

from panelmill.operators.changes import apply_changes, changed_cells, merge_cells
from panelmill.operators.joins import append_batches
from panelmill.operators.lookup import Lookup
from panelmill.operators.panel import make_indicators
from panelmill.plans.conform import translate_area_to_country_name
from panelmill.plans.loads import Loader
from panelmill.runtime.scratch import checkpoint_and_measure
from panelmill.runtime.threads import run_concurrently
from panelmill.settings import SUPPLY, SURVEY
from panelmill.sources.observations import revised_cells, wb_indicator_snapshot
from panelmill.sources.tables import LandedTables

_FEEDS = {SURVEY: "wb_observations", SUPPLY: "sdmx_data"}


def refresh_cross_section(loader: Loader, tables: LandedTables) -> DataFrame:
    """Refresh the loader's three stages from `tables`, and return the cross-section's changed cells.

    An imported panel keeps its cells and merges in data that landed after the import. If there is no new
    data, no rows are read and nothing is written. An interrupted refresh is completed by the next run.
    """
    snapshot = loader.find("clean", even_outdated=True) or loader.load()
    if snapshot.origin["is_adopted"]:
        raise ValueError(
            f"The cross-section in {loader.folder} was adopted, and has no panels to be refreshed from"
        )
    current_loader = Loader(tables, loader.folder, loader.sources.scope)
    was_in_sync = current_loader.find("clean") is not None
    survey_countries, supply_countries = run_concurrently(
        tables.spark,
        lambda: _refresh_panel(current_loader, SURVEY),
        lambda: _refresh_panel(current_loader, SUPPLY),
    )
    old_panel = snapshot.panel()
    lineage = current_loader.origin("clean")
    if lineage == snapshot.origin:
        return changed_cells(old_panel, old_panel).limit(0)

    affected_by_source = [
        survey_countries,
        supply_countries,
        _find_countries_with_new_gdp(current_loader, snapshot.origin["inputs"]),
    ]
    baseline_panel, country_filter = old_panel, None
    if was_in_sync and None not in affected_by_source:
        empty_df = old_panel.frame.select("country_name").limit(0)
        country_filter = Lookup(
            append_batches(
                [empty_df, *(df for dfs in affected_by_source for df in dfs)]
            ).distinct()
        )
        baseline_panel = old_panel.with_frame(
            old_panel.frame.join(country_filter.hinted, "country_name", "left_semi")
        )
    new_panel = current_loader.build_cross_section(country_filter).pinned()
    changes, metrics = checkpoint_and_measure(
        changed_cells(baseline_panel, new_panel), n_changes=count("*")
    )
    if metrics["n_changes"] or old_panel.indicators != new_panel.indicators:
        current_loader.stages["clean"].write(
            apply_changes(old_panel, new_panel, changes), lineage
        )
    else:
        current_loader.stages["clean"].confirm(lineage)
    return changes


def _refresh_panel(loader: Loader, name: str) -> list[DataFrame] | None:
    """Refresh one panel and return DataFrames of the countries affected in the study year, or None for all."""
    stage = loader.stages[name]
    snapshot = loader.find(name)
    tables = loader.tables
    sources = loader.sources
    is_imported = snapshot is not None and snapshot.origin["is_adopted"]
    if not is_imported and (
        snapshot is None or not tables.only_adds_to(snapshot.origin["inputs"])
    ):
        loader.build(name)
        return None
    if not tables.only_adds_to(snapshot.origin["inputs"], _FEEDS[name]):
        raise ValueError(
            f"Files of {_FEEDS[name]} were changed after the {name} panel was adopted, so can't be merged"
        )
    new_records = tables.added_since(snapshot.origin["inputs"], _FEEDS[name])
    if new_records is None:
        return []

    if name == SURVEY:
        cells = revised_cells(new_records, sources.records(), sources.indicator_names)
    else:
        cells = sources.supply_cells(sources.scope.supply_years, new_records)
    cells, metrics = checkpoint_and_measure(
        cells.withColumn("source", lit(name)),
        years=collect_set("year"),
        names=collect_set("indicator"),
    )
    indicators = tuple(
        dict.fromkeys(
            snapshot.indicators + make_indicators(name, sorted(metrics["names"]))
        )
    )
    # A new column changes the CSV header, so every year partition must be rewritten.
    years = metrics["years"] if indicators == snapshot.indicators else None
    merged_panel = merge_cells(
        snapshot.panel(years), cells, indicators, add=name == SUPPLY
    )
    stage.write(
        merged_panel,
        loader.origin(name, is_imported),
        keep_other_years=years is not None,
    )

    study_year_cells = cells.where(col("year") == sources.scope.year)
    affected_countries = (
        study_year_cells
        if name == SURVEY
        else translate_area_to_country_name(
            study_year_cells.select("area").distinct(), sources.countries
        )
    )
    return [affected_countries.select("country_name")]


def _find_countries_with_new_gdp(
    loader: Loader, inputs: dict
) -> list[DataFrame] | None:
    """Return the countries with new GDP records, or None for all if the dimension or earlier records have changed."""
    if not loader.tables.only_adds_to(inputs, "wb_countries", "wb_observations"):
        return None
    new_records = loader.tables.added_since(inputs, "wb_observations")
    scope = loader.sources.scope
    if new_records is None:
        return []
    return [
        wb_indicator_snapshot(new_records, scope.gdp_indicator_id, scope.year).select(
            "country_name"
        )
    ]
