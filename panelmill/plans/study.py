"""Build the study's features, chart tables and model reports from the stored cross-section."""

from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, inline, struct, when

from panelmill.charts.boxes import compute_box_stats, build_strip_plot_points
from panelmill.charts.calibration import (
    compute_bootstrap_band,
    compute_calibration_line,
)
from panelmill.charts.density import estimate_group_density
from panelmill.charts.maps import compute_choropleth_values, compute_map_ranges
from panelmill.charts.pairs import pair_points
from panelmill.functions.expressions import column, typed_literal, quoted
from panelmill.models.evaluation import (
    Model,
    cross_validate,
    build_cv_report,
    build_error_report,
    fit_predict,
    compute_regression_metrics,
)
from panelmill.models.linear import linear_regression
from panelmill.models.pca import pca_project
from panelmill.operators.correlation import correlation
from panelmill.operators.features import LABEL, exploration_features, feature_matrix
from panelmill.operators.filters import filter_not_equal, filter_not_null
from panelmill.operators.joins import enrich, merge_sources
from panelmill.operators.lookup import Lookup
from panelmill.operators.panel import Panel, decode_ordinals
from panelmill.operators.quantiles import MEDIAN, QUARTILES, summarize
from panelmill.operators.reshape import unpivot_values
from panelmill.operators.sampling import holdout_split, kfold_assign
from panelmill.operators.statistics import describe_columns, group_median
from panelmill.operators.themes import (
    indicator_statistics,
    rank_by_median,
    require_members,
    select_theme_indicators,
)
from panelmill.plans.conform import repartition_by_country
from panelmill.plans.loads import Loader
from panelmill.runtime.frames import local_frame
from panelmill.runtime.threads import computed_once, run_concurrently
from panelmill.settings import GDP_PER_CAPITA, SUPPLY, Method, Scope
from panelmill.sources.csv_exports import export_cross_section
from panelmill.sources.tables import LandedTables
from panelmill.storage.tables import PanelSnapshot, StoredTable, materialize

# Tables written by a full run. Each is produced by the `Study` method of the same name.
OUTPUTS = (
    "clean_cross_section",
    "feature_summary",
    "world_map_values",
    "theme_box_stats",
    "theme_strip_points",
    "pair_points",
    "income_group_density",
    "pca_by_income_group",
    "cross_validation_report",
    "holdout_report",
    "holdout_calibration",
    "holdout_coefficients",
)

# Display name of the label in the summary table.
LABEL_TITLE = "gdppercap"


class Study:
    """Builds all tables of a study from a single version of the stored cross-section.

    Shared intermediate results, such as the top indicator per theme or the train/test split, are cached per instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        scope: Scope = Scope(),
        method: Method | None = None,
    ):
        self.spark = spark
        self.loader = Loader(LandedTables(spark, input_dir), output_dir, scope)
        self.tables = self.loader.tables
        self.method = method or Method()

    def run(self) -> DataFrame:
        """Write all `OUTPUTS`, overwriting previous results, and return the row count read back from each."""
        counts = run_concurrently(
            self.spark, *[partial(self._store, name) for name in OUTPUTS]
        )
        return local_frame(
            self.spark,
            zip(OUTPUTS, counts, strict=True),
            "output_name string, n_rows bigint",
        )

    def output(self, name: str) -> StoredTable:
        """Return the table for one of `OUTPUTS`, or for ``maps`` (map values with geometry, partitioned by map)."""
        return StoredTable(self.spark, f"{self.loader.own_folder}/outputs/{name}")

    def _store(self, name: str) -> int:
        return self.output(name).write(getattr(self, name)()).count()

    # Cross-section and features

    @computed_once
    def _cross_section(self) -> PanelSnapshot:
        return self.loader.load()

    def _derived(
        self, name: str, build: Callable[[], DataFrame], by_themes: bool = True
    ) -> DataFrame:
        """Materialize a derived Parquet table alongside the cross-section.

        The table is rebuilt when the cross-section, the country dimension or (if `by_themes`) the themes change.
        """
        themes = [asdict(theme) for theme in self.method.themes if by_themes]
        dependencies = [
            self._cross_section.folders,
            self.tables.extent("wb_countries"),
            themes,
        ]
        return materialize(
            self.spark, f"{self.loader.own_folder}/stages/{name}", build, dependencies
        )

    @computed_once
    def countries(self) -> Panel:
        """The cross-section with country ID and income group, materialized so the analysis never reparses the CSV."""
        snapshot = self._cross_section

        def add_country_attributes() -> DataFrame:
            country_dim = self.loader.sources.countries
            df = repartition_by_country(snapshot.panel(), country_dim)
            return enrich(
                df, country_dim.hinted, "country_name", ["country_id", "income_group"]
            )

        return Panel(
            self._derived("clean_columnar", add_country_attributes, by_themes=False),
            snapshot.indicators,
        )

    @computed_once
    def _candidates(self) -> Panel:
        return select_theme_indicators(
            self.countries, self.method.themes, label=GDP_PER_CAPITA
        )

    @computed_once
    def _members(self) -> DataFrame:
        """Theme indicators ranked by median, materialized for reuse because exact quartiles take several passes."""
        return self._derived(
            "members",
            lambda: rank_by_median(
                indicator_statistics(self._candidates), self.method.themes
            ),
        )

    @computed_once
    def _ranked_members(self) -> Lookup:
        return Lookup(self._members)

    @computed_once
    def winners(self) -> list[Row]:
        """The highest-median indicator of each theme, with its statistics. Raises if a theme has no indicators."""
        winners = self._members.where("median_rank = 1").collect()
        require_members(self.method.themes, {winner.theme for winner in winners})
        return winners

    @computed_once
    def features(self) -> DataFrame:
        """One row per country with its attributes, one feature per theme and the label.

        Materialized because the models scan it many times.
        """
        themes = self.method.themes
        return self._derived(
            "features",
            lambda: feature_matrix(
                self.countries, themes, self.winners, GDP_PER_CAPITA
            ),
        )

    def clean_cross_section(self) -> DataFrame:
        """Return the non-null cells of the cross-section in long format."""
        return self.countries.cells().select(
            "country_name", "source", "indicator", "value"
        )

    def export_clean_csv(self, csv_path: str) -> None:
        """Export the cross-section to a new directory of CSV files that another study can use as input.

        Empty columns are retained, except for supply-side indicators that were searched for but returned no data.
        """
        panel = self._cross_section.panel()
        if not self._cross_section.origin["is_adopted"]:
            non_empty_indicators = set(
                self.loader.supply_panel().without_empty_indicators().indicators
            )
            panel = panel.only(
                lambda indicator: indicator.source != SUPPLY
                or indicator in non_empty_indicators
            )
        export_cross_section(panel, self.loader.sources.scope.year, csv_path)

    def theme_winners(self) -> DataFrame:
        """Return the highest-median indicator of each theme, breaking ties by cross-section column order."""
        rows = map(
            itemgetter(
                "theme", "theme_no", "source", "indicator", "median_value", "n_values"
            ),
            self.winners,
        )
        schema = "theme string, theme_no int, source string, indicator string, median_value double, n_values bigint"
        return local_frame(self.spark, rows, schema)

    def theme_feature_matrix(self) -> DataFrame:
        """Return the model input: `features` without the country attributes."""
        return self.features.select("country_name", *self.method.features, LABEL)

    def exploration_table(self) -> DataFrame:
        """Return country name and income group, followed by the variables used in the exploratory charts."""
        features_df = self.features.select(
            "country_name", "income_group", *self.method.features, LABEL
        )
        return exploration_features(features_df, self.method.themes)

    def feature_summary(self) -> DataFrame:
        """Return summary statistics for each feature (named after its theme) and for the label."""
        display_names = [*(theme.name for theme in self.method.themes), LABEL_TITLE]
        renamed_df = self.features.select(*self.method.features, LABEL).toDF(
            *display_names
        )
        return (
            describe_columns(renamed_df)
            .withColumnRenamed("column_name", "variable")
            .drop("n_missing")
        )

    def feature_imputation_report(self) -> DataFrame:
        """Count, per theme, the mean-imputed countries and those whose feature is null because its log is undefined."""
        themes = self.method.themes
        null_counts_sql = ", ".join(
            f"count_if({quoted(theme.feature)} IS NULL)" for theme in themes
        )
        counts = self.features.selectExpr(
            "count(*) AS n_countries", f"array({null_counts_sql}) AS undefined"
        )
        winners = [winner.asDict() for winner in self.winners]
        winners_literal = typed_literal(
            winners,
            "array<struct<theme:string, theme_no:int, indicator:string, n_values:bigint, mean_value:double>>",
        )
        return counts.select("*", inline(winners_literal)).selectExpr(
            "theme",
            "indicator",
            "n_countries",
            "n_countries - n_values AS n_filled",
            "mean_value AS filled_with",
            "undefined[theme_no - 1] AS n_undefined",
        )

    def income_group_profile(self) -> DataFrame:
        """Return the count, mean and median per indicator and income group.

        The overall median includes countries with no income group.
        """
        values = self.countries.values()
        group_stats, overall_medians = run_concurrently(
            self.spark,
            lambda: summarize(
                filter_not_null(values, "income_group"),
                ["ordinal", "income_group"],
                quantiles=MEDIAN,
            ),
            lambda: group_median(values, ["ordinal"]).withColumnRenamed(
                "median_value", "overall_median"
            ),
        )
        profile = decode_ordinals(
            merge_sources([group_stats, overall_medians], "ordinal"),
            self.countries.indicators,
        )
        return profile.withColumnRenamed("n_values", "n_countries").select(
            "source",
            "indicator",
            "income_group",
            "n_countries",
            "mean_value",
            "median_value",
            "overall_median",
        )

    # Chart tables

    def world_map_values(self) -> DataFrame:
        """Write the ``maps`` table and return it without geometry.

        Countries that share an ID are deduplicated, keeping the first by name.
        """
        maps = self.method.maps
        value_cols = [
            self.countries.value_of(indicator).alias(name)
            for name, indicator in maps.items()
        ]
        first_by_name = self.countries.frame.groupBy(expr("country_id AS iso_a3")).agg(
            F.min(struct("country_name", *value_cols)).alias("country")
        )
        shapes = self.tables.read("country_shapes")
        country_lookup = Lookup(first_by_name.select("iso_a3", "country.*"))
        visible_shapes = filter_not_equal(
            shapes, "continent", self.method.hidden_continent
        )
        log_maps = [name for name in maps if not maps[name].is_share]
        shared_scale = self.method.shared_map_scale
        is_visible = bool_or(
            ~col("continent").eqNullSafe(self.method.hidden_continent)
        ).alias("_is_shown")
        matched_countries = (
            shapes.groupBy("iso_a3")
            .agg(is_visible)
            .join(country_lookup.hinted, "iso_a3")
        )
        visible_values = {
            name: when(col("_is_shown"), column(name))
            for name in maps
            if name != shared_scale
        }
        ranges = compute_map_ranges(
            matched_countries.withColumns(visible_values), list(maps), log_maps
        )
        geo_df = country_lookup.join(
            visible_shapes, ["iso_a3"], "left", row_key="shape_id"
        )
        choropleth_df = compute_choropleth_values(
            geo_df.select("shape_id", "country_name", "geometry_wkb", *maps),
            list(maps),
            log_maps,
            shared_scale,
            ranges,
        )
        stored_df = self.output("maps").write(choropleth_df, partition_by=["map_name"])
        return stored_df.select(
            "shape_id",
            "map_name",
            "country_name",
            "value",
            "is_missing",
            "colour_position",
        )

    def theme_box_stats(self) -> DataFrame:
        """Return box plot statistics per theme and indicator."""
        box_stats = compute_box_stats(
            self._candidates.values(), self._ranked_members, ["ordinal"]
        )
        stat_cols = [*QUARTILES, "whisker_low", "whisker_high", "n_outliers"]
        return box_stats.select(
            "theme",
            "source",
            "indicator",
            "n_values",
            *stat_cols,
            "median_rank",
            "log_axis",
        )

    def theme_strip_points(self) -> DataFrame:
        """Return one strip plot point per theme, indicator and country."""
        points = build_strip_plot_points(
            self._candidates.values(), self._ranked_members, ["ordinal"]
        )
        return points.select(
            "theme",
            "source",
            "indicator",
            "country_name",
            "value",
            "median_rank",
            "is_outlier",
        )

    def pair_points(self) -> DataFrame:
        """Return one pair plot point per country and pair of variables."""
        df = self.exploration_table()
        points = pair_points(df, df.columns[2:], keep=["country_name", "income_group"])
        return points.select("country_name", "x_var", "y_var", "x", "y", "income_group")

    def feature_correlations(self) -> DataFrame:
        """Compute the correlation of each variable pair in `pair_points`."""
        return (
            self.pair_points()
            .groupBy("x_var", "y_var")
            .agg(expr("count(*) AS n_countries"), correlation("x", "y"))
        )

    def income_group_density(self) -> DataFrame:
        """Estimate a density curve per variable and income group."""
        values = unpivot_values(
            self.exploration_table(), ["country_name", "income_group"], name="variable"
        )
        curves = estimate_group_density(values, ["variable", "income_group"])
        return curves.select(
            "variable", "income_group", "grid_no", "x", "density", "bandwidth"
        )

    def pca_by_income_group(self) -> DataFrame:
        """Fit PCA on the training countries and return their scores on the first two principal components."""
        return pca_project(self._training, self.method.features).select(
            "country_name", "income_group", "pca1", "pca2"
        )

    # Models

    @property
    def modelled(self) -> DataFrame:
        """The countries whose features and label are all non-null."""
        return filter_not_null(
            self.features.drop("country_id"), *self.method.features, LABEL
        )

    @computed_once
    def _split(self) -> DataFrame:
        return holdout_split(
            self.modelled, "country_name", self.method.test_size, self.method.seed
        )

    @property
    def _training(self) -> DataFrame:
        return self._split.where("NOT is_test")

    @computed_once
    def _folds(self) -> DataFrame:
        return kfold_assign(self.modelled, ["country_name"], self.method.n_folds)

    @computed_once
    def _predictions(self) -> DataFrame:
        return self._predict(self.method.models)

    def _predict(self, models: Mapping[str, Model]) -> DataFrame:
        test_df = self._split.where("is_test")
        id_cols = ["country_name", "income_group"]
        return fit_predict(
            self._training, test_df, models, self.method.features, LABEL, id_cols
        )

    def _cross_validate(self, models: Mapping[str, Model]) -> DataFrame:
        return cross_validate(
            self._folds, models, self.method.features, LABEL, self.method.n_folds
        )

    def holdout_split(self) -> DataFrame:
        """Return the train/test assignment of each country with complete features."""
        return self._split.select("country_name", "is_test")

    def holdout_predictions(self) -> DataFrame:
        """Return each model's prediction for each country in the holdout set."""
        return self._predictions.drop("income_group")

    def holdout_report(self) -> DataFrame:
        """Return each model's error metrics on the holdout set."""
        return build_error_report(self._predictions, self.method.digits)

    def holdout_errors_by_income_group(self) -> DataFrame:
        """Return unrounded holdout error metrics and R-squared per model and income group."""
        metrics = compute_regression_metrics(
            self._predictions, ["model", "income_group"]
        )
        return metrics.withColumnRenamed("n_rows", "n_test")

    def holdout_coefficients(self) -> DataFrame:
        """Return the coefficients of an ordinary least squares fit on the training set."""
        model = linear_regression(self._training, self.method.features, LABEL)
        display_names = {theme.feature: theme.name for theme in self.method.themes}
        weights = model.coefficients() if model else {}
        rows = [
            (display_names.get(term, term), weight, model.n_rows)
            for term, weight in weights.items()
        ]
        return local_frame(
            self.spark, rows, "variable string, coefficient double, n_train bigint"
        )

    def holdout_calibration(self) -> DataFrame:
        """Return each model's calibration line (predicted vs. actual) with a standard-error confidence band."""
        return compute_calibration_line(self._predictions)

    def bootstrap_calibration_band(self) -> DataFrame:
        """Return each model's calibration line with a bootstrap confidence band."""
        return compute_bootstrap_band(
            self._predictions, "country_name", seed=self.method.seed
        )

    def cross_validation_folds(self) -> DataFrame:
        """Return each model's scores per fold, using contiguous folds of countries sorted by name."""
        return self._cross_validate(self.method.models)

    def cross_validation_report(self) -> DataFrame:
        """Return each model's scores averaged across folds."""
        return build_cv_report(
            self.cross_validation_folds(), self.method.digits
        ).withColumnRenamed("n_rows", "n_countries")

    def compare_models(self, custom_models: Mapping[str, Model]) -> DataFrame:
        """Return unrounded holdout errors and cross-validation scores for the study's models and `custom_models`."""
        duplicate_names = sorted(custom_models.keys() & self.method.models.keys())
        if duplicate_names:
            raise ValueError(f"The study already has models named {duplicate_names}")
        models = {**self.method.models, **custom_models}
        holdout_errors, cv_scores = run_concurrently(
            self.spark,
            lambda: build_error_report(self._predict(models), digits=None),
            lambda: build_cv_report(self._cross_validate(models), digits=None),
        )
        cv_scores = cv_scores.selectExpr(
            "model", "neg_mse AS cv_neg_mse", "r2 AS cv_r2"
        )
        scores = enrich(holdout_errors, cv_scores, "model", ["cv_neg_mse", "cv_r2"])
        return scores.select(
            "model",
            col("model").isin(list(custom_models)).alias("is_custom"),
            *scores.columns[1:],
        )
