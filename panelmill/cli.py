"""Command-line interface: ``python -m panelmill COMMAND INPUT_DIR OUTPUT_DIR``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelmill.plans.adoption import cached_panel_adoption
from panelmill.plans.audits import response_validation
from panelmill.plans.conformed import yearly_cross_sections
from panelmill.plans.datasets import load_datasets
from panelmill.plans.history import observation_history
from panelmill.plans.loads import Loader
from panelmill.plans.recovery import missing_gdp_estimates, reconciled_cross_section
from panelmill.plans.refresh import refresh_cross_section
from panelmill.plans.study import Study
from panelmill.plans.upkeep import unified_fact_table
from panelmill.runtime.session import build_session
from panelmill.settings import Method, Scope
from panelmill.sources.tables import LandedTables
from panelmill.streaming.daily_stats import stream_daily_indicator_stats
from panelmill.streaming.group_means import stream_income_group_means
from panelmill.streaming.scoring import stream_model_scoring
from panelmill.streaming.sdmx_ingest import stream_sdmx_ingest

PRINTED_OUTPUTS = (
    "feature_summary",
    "cross_validation_report",
    "holdout_report",
    "holdout_coefficients",
)
TABLES = {
    "adoption": cached_panel_adoption,
    "reconciled": reconciled_cross_section,
    "estimates": missing_gdp_estimates,
    "history": observation_history,
    "conformed": yearly_cross_sections,
}
STREAMS = {
    "sdmx": stream_sdmx_ingest,
    "means": stream_income_group_means,
    "daily": stream_daily_indicator_stats,
    "scores": stream_model_scoring,
}


def _show_table(title: str, table: DataFrame) -> None:
    print(title)
    table.show(100, truncate=False)


def _build_scope(options: argparse.Namespace) -> Scope:
    years = (options.year, options.year + 1)
    return Scope(
        options.year,
        options.survey_name,
        supply_years=years,
        supply_dataset=options.supply_dataset,
        keep_singletons=not options.drop_singletons,
    )


def _study(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the full study, write its tables and print its reports."""
    method = Method(
        test_size=options.test_size,
        seed=options.seed,
        n_folds=options.folds,
        shared_map_scale=options.shared_scale,
    )
    study = Study(
        spark, options.input_dir, options.output_dir, _build_scope(options), method
    )
    if options.clean_csv:
        study.loader.adopt("clean", options.clean_csv)
    _show_table("stored outputs", study.run())
    for name in PRINTED_OUTPUTS:
        report = study.output(name).read()
        _show_table(name, report.orderBy(report.columns[0]))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the panels and the cross-section, or resume an interrupted load."""
    loader = Loader(
        LandedTables(spark, options.input_dir),
        options.output_dir,
        _build_scope(options),
    )
    for stage, path in (("survey", options.survey_csv), ("supply", options.supply_csv)):
        if path:
            loader.adopt(stage, path)
    loader.load()
    _show_table("stages", loader.report())


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the study's cross-section as CSV files that another study can use as input."""
    Study(
        spark, options.input_dir, options.output_dir, _build_scope(options)
    ).export_clean_csv(options.csv_dir)
    print(f"exported to {options.csv_dir}")


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the stored cross-section with newly landed data."""
    tables = LandedTables(spark, options.input_dir)
    changes = refresh_cross_section(
        Loader(tables, options.output_dir, _build_scope(options)), tables
    )
    _show_table(
        "changed cells",
        changes.groupBy("source", "change_type")
        .count()
        .orderBy("source", "change_type"),
    )


def _facts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write all sources and years to a single long-format fact table."""
    facts = unified_fact_table(spark, options.input_dir, options.output_dir)
    _show_table(
        "stored facts",
        facts.groupBy("year", "source").count().orderBy("year", "source"),
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the landed responses and quarantine the unusable ones."""
    results = response_validation(spark, options.input_dir, options.output_dir)
    _show_table(
        "responses",
        results.groupBy("table_name", "status").count().orderBy("table_name", "status"),
    )


def _datasets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate each SDMX dataset against its structure definition and write it separately."""
    tables = LandedTables(spark, options.input_dir)
    cells = load_datasets(tables.read("sdmx_data"), tables, options.output_dir)
    _show_table(
        "stored cells", cells.groupBy("dataset_id").count().orderBy("dataset_id")
    )


def _store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write an additional table: imported caches, reconciled countries, GDP estimates, history or conformed panels."""
    table = TABLES[options.job](spark, options.input_dir, options.output_dir)
    print(f"{table.count():,} rows stored")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job to ingest the files that have landed since its last run."""
    table = STREAMS[options.job](spark, options.input_dir, options.output_dir)
    print(f"{table.count():,} rows stored")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelmill", description="Indicator panel analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for run in (
        _study,
        _load,
        _export,
        _refresh,
        _facts,
        _validate,
        _datasets,
        _store,
        _stream,
    ):
        commands[run] = subparsers.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        commands[run].add_argument("input_dir", help="the folder of the landed tables")
        commands[run].add_argument("output_dir", help="the folder for stored tables")
        commands[run].set_defaults(run=run)
    for run in (_study, _load, _export, _refresh):
        commands[run].add_argument(
            "--year", type=int, default=Scope.year, help="the year of the cross-section"
        )
        commands[run].add_argument(
            "--survey-name",
            type=str.lower,
            default=Scope.survey_name,
            help="the dataset",
        )
        commands[run].add_argument(
            "--supply-dataset", help="the SDMX dataset to use, if several have landed"
        )
        commands[run].add_argument(
            "--drop-singletons",
            action="store_true",
            help="skip series of one lone observation",
        )
    commands[_export].add_argument("csv_dir", help="a new folder for the CSV files")
    commands[_load].add_argument(
        "--survey-csv", help="an existing wide panel by country name, to use as it is"
    )
    commands[_load].add_argument(
        "--supply-csv", help="an existing wide panel by area code, to use as it is"
    )
    commands[_study].add_argument(
        "--test-size", type=float, default=Method.test_size, help="the held-out share"
    )
    commands[_study].add_argument(
        "--seed", type=int, default=Method.seed, help="the seed of the hold-out split"
    )
    commands[_study].add_argument(
        "--folds", type=int, default=Method.n_folds, help="the number of folds"
    )
    commands[_study].add_argument(
        "--clean-csv", help="an existing cross-section, to study as it is"
    )
    commands[_study].add_argument(
        "--shared-scale", metavar="MAP", help="the map whose log scale the others share"
    )
    commands[_store].add_argument("--job", choices=TABLES, required=True)
    commands[_stream].add_argument("--job", choices=STREAMS, required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(SparkSession.getActiveSession() or build_session("panelmill"), options)
