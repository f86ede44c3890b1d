"""Recover countries dropped from the study because of a name mismatch or missing GDP."""

import math
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from panelmill.functions.expressions import typed_literal
from panelmill.models.linear import LeastSquares, model_from_frame, model_to_frame
from panelmill.operators.features import LABEL, feature_matrix
from panelmill.operators.filters import filter_not_null
from panelmill.operators.joins import enrich
from panelmill.operators.lookup import Lookup
from panelmill.operators.panel import Indicator, Panel
from panelmill.plans.conform import Sources, clean_panel, covered_countries
from panelmill.plans.loads import Loader
from panelmill.plans.study import Study
from panelmill.runtime.frames import local_frame
from panelmill.runtime.threads import run_concurrently
from panelmill.settings import GDP_PER_CAPITA, Method
from panelmill.sources.tables import LandedTables
from panelmill.storage.tables import StoredPanel, StoredTable

_ESTIMATES = (
    "country_name string, model string, n_train bigint, n_gaps int, prediction double"
)


def unlisted_spellings(records: DataFrame, countries: Lookup) -> DataFrame:
    """Return the record count (``n_rows``) per ``spelling`` and ``code`` for names missing from the country dimension.

    ``listed_name`` is the dimension's canonical name if the code is non-empty and maps to exactly one name, else null.
    """
    name_counts = records.groupBy(
        expr("country.value AS country_name"), expr("country.id AS code")
    ).count()
    unmatched_names = countries.select("country_name").join(
        name_counts, ["country_name"], "left_anti", row_key="code"
    )
    countries_by_code = countries.frame.where("iso2code != ''").groupBy(
        expr("iso2code AS code")
    )
    name_lookup = Lookup(
        countries_by_code.agg(
            expr("if(count(*) = 1, min(country_name), NULL) AS listed_name")
        )
    )
    resolved_names = name_lookup.join(
        unmatched_names, ["code"], "left", row_key="country_name"
    )
    return resolved_names.selectExpr(
        "country_name AS spelling", "code", "listed_name", "count AS n_rows"
    )


def respelled(records: DataFrame, replacements: Lookup) -> DataFrame:
    """Replace country names, including null ones, with the canonical names found by `unlisted_spellings`."""
    name_lookup = replacements.select(
        expr("struct(code AS id, spelling AS value) AS country"), "listed_name"
    )
    joined = name_lookup.join(records, ["country"], "left", row_key="record_id")
    country = col("country").withField(
        "value", coalesce("listed_name", "country.value")
    )
    return joined.withColumn("country", country).select(records.columns)


def reconciled_cross_section(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cross-section's cells after mapping unmatched country names to canonical names by country code.

    ``is_recovered`` flags countries missing from the original cross-section, which is left unchanged. The new
    ``cross_section`` and the ``replaced`` and ``unresolved`` names are written to the ``reconciled`` folder.
    """
    loader = Loader(LandedTables(spark, input_dir), output_dir)
    sources = loader.sources
    year = loader.sources.scope.year
    folder = f"{loader.folder}/reconciled"
    original_panel, spellings = run_concurrently(
        spark,
        loader.cross_section,
        lambda: Lookup(unlisted_spellings(sources.records(), sources.countries)),
    )
    replacements = spellings.where("listed_name IS NOT NULL")
    unresolved = spellings.where("listed_name IS NULL")

    def store_cross_section() -> Panel:
        reconciled_sources = Sources(
            loader.tables, sources.scope, respelled(sources.records(), replacements)
        )
        survey = reconciled_sources.survey_panel(year).pinned()
        supply = loader.supply_panel([year])
        panel = clean_panel(
            survey, supply, sources.countries, reconciled_sources.gdp(year), year
        )
        return StoredPanel(spark, f"{folder}/cross_section").write(panel).panel()

    panel, *_ = run_concurrently(
        spark,
        store_cross_section,
        partial(StoredTable(spark, f"{folder}/replaced").write, replacements.frame),
        partial(
            StoredTable(spark, f"{folder}/unresolved").write,
            unresolved.frame.drop("listed_name"),
        ),
    )
    original_countries = original_panel.frame.selectExpr(
        "country_name", "false AS is_recovered"
    )
    flagged_rows = enrich(
        panel.frame, original_countries, "country_name", ["is_recovered"]
    ).fillna({"is_recovered": True})
    return (
        panel.with_frame(flagged_rows)
        .cells()
        .select("country_name", "source", "indicator", "value", "is_recovered")
    )


def fit_estimator(study: Study) -> DataFrame:
    """Select the best least-squares model by cross-validation, breaking ties by name, and refit it on all folds.

    Returns one row with the model, each theme's top indicator and its imputation mean, or no rows if there are no folds.
    """
    scores = defaultdict(list)
    for fold in study.cross_validation_folds().collect():
        if isinstance(study.method.models[fold.model], LeastSquares):
            scores[fold.model].append(fold.neg_mse)
    best_name = min(
        scores, key=lambda name: (-math.fsum(scores[name]), name), default=None
    )
    model = (
        study.method.models[best_name].fit(study.modelled, study.method.features, LABEL)
        if scores
        else None
    )
    top_indicators = typed_literal(
        [row.asDict() for row in study.winners],
        "array<struct<theme: string, source: string, indicator: string, mean_value: double>>",
    )
    return model_to_frame(study.spark, model).withColumns(
        {"model": lit(best_name).cast("string"), "winners": top_indicators}
    )


def estimate_gdp(panel: Panel, estimator: DataFrame, method: Method) -> DataFrame:
    """Predict log GDP per capita with the model from `fit_estimator`. ``n_gaps`` counts the imputed features."""
    model_row = estimator.first()
    if model_row is None:
        return local_frame(estimator.sparkSession, [], _ESTIMATES)
    null_flags = [
        panel.value_of(Indicator(row.source, row.indicator)).isNull()
        for row in model_row.winners
    ]
    panel_with_null_counts = panel.with_frame(
        panel.frame.withColumn("n_gaps", sum(flag.cast("int") for flag in null_flags))
    )
    predictions = model_from_frame(estimator).transform(
        feature_matrix(
            panel_with_null_counts, method.themes, model_row.winners, GDP_PER_CAPITA
        )
    )
    estimates = predictions.withColumns(
        {"model": lit(model_row.model), "n_train": lit(model_row.n_rows).cast("long")}
    )
    return estimates.select("country_name", "model", "n_train", "n_gaps", "prediction")


def missing_gdp_estimates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    method: Method | None = None,
) -> DataFrame:
    """Predict log GDP per capita with the study's best model for countries excluded only because GDP is missing.

    These countries are not used for indicator selection, imputation means or training. The outputs ``gdp_model``
    and ``gdp_estimates`` are stored separately from the reported values.
    """
    study = Study(spark, input_dir, output_dir, method=method)
    estimator = study.output("gdp_model").write(fit_estimator(study))
    loader = study.loader
    year = study.loader.sources.scope.year
    covered_panel = covered_countries(
        loader.survey_panel([year]),
        loader.supply_panel([year]),
        loader.sources.countries,
        year,
    )
    reported_gdp = filter_not_null(loader.gdp(), "gdp_per_capita")
    unlabelled_panel = covered_panel.with_frame(
        covered_panel.frame.join(reported_gdp, "country_name", "left_anti")
    )
    return study.output("gdp_estimates").write(
        estimate_gdp(unlabelled_panel, estimator, study.method)
    )
