"""Standalone jobs for the full study and each of its tables, using the default scope and method.

Each job builds or reuses the stored cross-section. To produce several tables, or to customise the scope or
method, use a single `Study` object instead.
"""

from collections.abc import Mapping

from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession

from panelmill.models.evaluation import Model
from panelmill.plans.study import Study
from panelmill.runtime.scratch import new_folder


def full_study_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study from the landed responses, store its twelve outputs and return their row counts."""
    return Study(spark, input_dir, output_dir or new_folder(spark, "study")).run()


def theme_winners(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the indicator with the highest median per theme. Fails if a theme has no indicators."""
    return Study(spark, input_dir, output_dir).theme_winners()


def theme_feature_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return log GDP and each theme's top indicator per country, with nulls imputed and levels log-transformed."""
    return Study(spark, input_dir, output_dir).theme_feature_matrix()


def exploration_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return features and income groups for exploratory charts, with supply-side features log-transformed again."""
    return Study(spark, input_dir, output_dir).exploration_table()


def feature_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the count, mean, dispersion, range and exact quartiles of each feature and the label."""
    return Study(spark, input_dir, output_dir).feature_summary()


def feature_imputation_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how much of each feature was imputed, and the number of countries for which its log is undefined."""
    return Study(spark, input_dir, output_dir).feature_imputation_report()


def income_group_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the count, mean and exact median per income group and indicator, along with the overall median."""
    return Study(spark, input_dir, output_dir).income_group_profile()


def world_map_values(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the account, bank-branch and GDP maps with geometry, and return each shape's value and colour."""
    return Study(spark, input_dir, output_dir).world_map_values()


def theme_box_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics for each theme's indicators, ranked by median."""
    return Study(spark, input_dir, output_dir).theme_box_stats()


def theme_strip_points(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the points overlaid on the box plots, each with its box's rank and an outlier flag."""
    return Study(spark, input_dir, output_dir).theme_strip_points()


def pair_points(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the pair plot points, one per country and pair of study variables."""
    return Study(spark, input_dir, output_dir).pair_points()


def feature_correlations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the correlation of each variable pair in the pair plot to identify redundant features."""
    return Study(spark, input_dir, output_dir).feature_correlations()


def income_group_density(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate density curves per variable and income group for the pair plot's diagonal."""
    return Study(spark, input_dir, output_dir).income_group_density()


def pca_by_income_group(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project the training countries' features onto the first two principal components, and add income groups."""
    return Study(spark, input_dir, output_dir).pca_by_income_group()


def holdout_split(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a reproducible, shuffled 80/20 train/test split of the modelled countries."""
    return Study(spark, input_dir, output_dir).holdout_split()


def holdout_predictions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model's log GDP per capita predictions for the test set."""
    return Study(spark, input_dir, output_dir).holdout_predictions()


def holdout_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report error metrics for the three models on the same test set."""
    return Study(spark, input_dir, output_dir).holdout_report()


def holdout_errors_by_income_group(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each model's unrounded test errors per income group (including null) to show where it performs worst."""
    return Study(spark, input_dir, output_dir).holdout_errors_by_income_group()


def holdout_coefficients(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the intercept and per-theme coefficients of the linear model fitted on the training set."""
    return Study(spark, input_dir, output_dir).holdout_coefficients()


def holdout_calibration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each model's calibration line (predicted vs. actual log GDP) with a 95% band from its standard errors."""
    return Study(spark, input_dir, output_dir).holdout_calibration()


def bootstrap_calibration_band(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the calibration lines with a 95% confidence band from 1,000 bootstrap resamples of the test set."""
    return Study(spark, input_dir, output_dir).bootstrap_calibration_band()


def cross_validation_folds(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each model on five consecutive folds of the countries, refitting it for every fold."""
    return Study(spark, input_dir, output_dir).cross_validation_folds()


def cross_validation_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the three models by their mean scores across the five folds."""
    return Study(spark, input_dir, output_dir).cross_validation_report()


def custom_model_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    models: Mapping[str, Model] | None = None,
) -> DataFrame:
    """Evaluate custom models on the study's holdout split and folds, and report them alongside the built-in ones.

    `models` maps display names to ``pyspark.ml`` estimators or `LeastSquares`. Defaults to a lasso and a decision tree.
    """
    if models is None:
        models = {
            "Lasso Regression": LinearRegression(
                regParam=0.01, elasticNetParam=1.0, solver="normal"
            ),
            "Decision Tree Regression": DecisionTreeRegressor(maxDepth=4, seed=10),
        }
    return Study(spark, input_dir, output_dir).compare_models(models)
