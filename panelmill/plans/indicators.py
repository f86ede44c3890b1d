"""Exploratory analysis jobs for all indicators in the observation feed, including country aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, greatest, least, row_number

from panelmill.charts.density import APPROX_SERIES_TERMS, estimate_group_density
from panelmill.functions.expressions import typed_literal
from panelmill.models.evaluation import compute_regression_metrics
from panelmill.models.pca import fit_wide_pca
from panelmill.operators.correlation import correlation, pairwise_correlations
from panelmill.operators.filters import filter_not_null
from panelmill.operators.lookup import Lookup
from panelmill.operators.quantiles import MEDIAN, summarize
from panelmill.operators.sampling import sample_per_group
from panelmill.operators.statistics import estimate_distinct, estimate_quantiles
from panelmill.operators.themes import in_any_theme, top_indicator_per_theme
from panelmill.plans.conform import Sources
from panelmill.runtime.frames import local_frame
from panelmill.runtime.scratch import pin
from panelmill.settings import SURVEY_THEMES, Scope
from panelmill.sources.observations import current_values, wb_indicator_cells
from panelmill.sources.tables import LandedTables

SAMPLE_SIZE = 100
MIN_PAIRS = 3


def _read_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    return LandedTables(spark, input_dir).read("wb_observations")


def indicator_year_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact cross-country statistics per indicator and year, ranked by median within each year."""
    summary = summarize(
        pin(current_values(_read_observations(spark, input_dir)).drop("country_name")),
        ["indicator_id", "year"],
    )
    rank = row_number().over(
        Window.partitionBy("year").orderBy(desc("median_value"), "indicator_id")
    )
    return summary.drop("n_missing").withColumn("median_rank", rank)


def carry_forward_metrics(
    spark: SparkSession, input_dir: str, year: int = Scope.year
) -> DataFrame:
    """Compute per-indicator regression metrics for `year`, using each country's latest prior value as the prediction."""
    pairs = (
        current_values(_read_observations(spark, input_dir))
        .where(f"year <= {year}")
        .groupBy("indicator_id", "country_name")
        .agg(
            expr(f"max(if(year = {year}, value, NULL)) AS actual"),
            expr(f"max_by(value, if(year < {year}, year, NULL)) AS prediction"),
        )
    )
    metrics = compute_regression_metrics(
        filter_not_null(pairs, "actual", "prediction"), ["indicator_id"]
    )
    return metrics.withColumnRenamed("n_rows", "n_pairs")


def indicator_gdp_screen(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress log GDP per capita on each indicator per year, returning the OLS slope, intercept and correlation."""
    sources = Sources(LandedTables(spark, input_dir))
    predictors = current_values(
        _read_observations(spark, input_dir).where(
            col("indicator_id") != sources.scope.gdp_indicator_id
        )
    )
    labels = (
        sources.gdp()
        .where("gdp_per_capita > 0")
        .selectExpr("country_name", "year", "ln(gdp_per_capita) AS y")
    )
    x_varies = "min(value) < max(value)"
    # Rows are already deduplicated to one per country, indicator and year, so the join needs no salting.
    regressions = (
        predictors.join(Lookup(labels).hinted, ["country_name", "year"])
        .groupBy("indicator_id", "year")
        .agg(
            expr("count(*) AS n_pairs"),
            expr(f"if({x_varies}, regr_slope(y, value), NULL) AS slope"),
            expr(f"if({x_varies}, regr_intercept(y, value), NULL) AS intercept"),
            correlation("value", "y"),
        )
    )
    return regressions.where(f"n_pairs >= {MIN_PAIRS}")


def indicator_correlations(
    spark: SparkSession, input_dir: str, year: int = Scope.year
) -> DataFrame:
    """Compute pairwise correlations across countries to identify redundant survey indicators."""
    panel = Sources(LandedTables(spark, input_dir)).survey_panel(year)
    names = typed_literal(
        [indicator.name for indicator in panel.indicators], "array<string>"
    )
    pair = names[col("a")], names[col("b")]
    return pairwise_correlations(panel.frame, panel.dense(), MIN_PAIRS).select(
        least(*pair).alias("indicator_a"),
        greatest(*pair).alias("indicator_b"),
        "n_pairs",
        "correlation",
    )


def indicator_components(
    spark: SparkSession, input_dir: str, year: int = Scope.year, n_components: int = 2
) -> DataFrame:
    """Fit PCA on all survey indicators as a composite index, and return their loadings on the leading components.

    Missing values are mean-imputed. Indicators are standardised because shares and levels differ in scale.
    """
    panel = (
        Sources(LandedTables(spark, input_dir))
        .survey_panel(year)
        .with_values()
        .pinned()
    )
    names = [indicator.name for indicator in panel.indicators]
    pca_model = fit_wide_pca(
        panel.frame, panel.dense(), names, n_components, standardise=True
    )
    schema = "component int, indicator string, loading double, explained_variance double, explained_share double"
    return local_frame(spark, pca_model.table() if pca_model else [], schema)


def strip_points_sample(
    spark: SparkSession, input_dir: str, year: int = Scope.year, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Draw a uniform, deterministic sample of countries per indicator to keep strip plots readable."""
    cells = pin(current_values(_read_observations(spark, input_dir), year).drop("year"))
    counts = cells.groupBy("indicator_id").agg(expr("count(*) AS n_values"))
    slot = row_number().over(Window.partitionBy("indicator_id").orderBy("country_name"))
    sampled_cells = sample_per_group(
        cells, ["indicator_id"], "country_name", size
    ).withColumn("slot", slot)
    return sampled_cells.join(counts, "indicator_id").select(
        "indicator_id", "slot", "n_values", "country_name", "value"
    )


def approx_indicator_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each indicator's quartiles in a single pass over the raw feed, including duplicates."""
    return estimate_quantiles(
        filter_not_null(_read_observations(spark, input_dir), "indicator_id"),
        ["indicator_id"],
        "obs_value",
    )


def approx_reporting_countries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting countries per indicator and period from the raw feed."""
    records = _read_observations(spark, input_dir).selectExpr(
        "indicator_id", "obs_date", "country.value AS name", "obs_value"
    )
    return (
        filter_not_null(records, *records.columns)
        .groupBy("indicator_id", "obs_date")
        .agg(
            expr("count(*) AS n_rows"),
            estimate_distinct("name").alias("approx_countries"),
        )
    )


def approx_theme_winners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top indicator per survey theme and year, ranked by approximate median."""
    sources = Sources(LandedTables(spark, input_dir))
    theme_indicators = sources.indicator_names.where(
        in_any_theme("indicator", SURVEY_THEMES)
    )
    cells = wb_indicator_cells(_read_observations(spark, input_dir), theme_indicators)
    medians = estimate_quantiles(cells, ["year", "indicator"], quantiles=MEDIAN)
    top_indicators = top_indicator_per_theme(
        medians, SURVEY_THEMES, ["year"], tie_break="indicator"
    )
    return top_indicators.selectExpr(
        "year", "theme", "n_members", "indicator", "median_value AS approx_median"
    )


def approx_indicator_density(
    spark: SparkSession, input_dir: str, year: int = Scope.year
) -> DataFrame:
    """Estimate each survey indicator's density curve from two sums per bin instead of the individual values."""
    cells = Sources(LandedTables(spark, input_dir)).survey_cells(year)
    return estimate_group_density(
        pin(cells.select("indicator", "value")),
        ["indicator"],
        n_terms=APPROX_SERIES_TERMS,
    )
