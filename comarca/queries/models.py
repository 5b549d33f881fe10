"""Model queries. The two prediction queries log and publish their holdout-year error alongside a baseline's."""

from pyspark.sql import DataFrame, SparkSession

from comarca.plans import models
from comarca.plans.lake import Lake
from comarca.plans.reports.population import forecast_linear_trend
from comarca.queries.inputs import build_staged_star

LATEST_POPULATION_YEAR = 2024
LATEST_DEATHS_YEAR = 2023


def impute_deaths_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing death counts from province and year effects."""
    return models.impute_missing_deaths(build_staged_star(spark, data_dir))


def forecast_population_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each municipality's population and forecast the next year."""
    return forecast_linear_trend(build_staged_star(spark, data_dir))


def cluster_provinces_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the provinces of all countries into four economy types."""
    return models.economy_types(build_staged_star(spark, data_dir))


def _publish_error_metrics(
    prediction: models.Prediction, name: str, lake: Lake
) -> DataFrame:
    lake.publish(f"{name}_error", prediction.scorecard())
    return prediction.rows


def predict_population_decline(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    year: int = LATEST_POPULATION_YEAR,
) -> DataFrame:
    """Predict each municipality's probability of population decline in `year`, training on earlier years."""
    prediction = models.predict_decline(build_staged_star(spark, data_dir), year)
    return _publish_error_metrics(
        prediction, f"population_decline_{year}", Lake(spark, lake_dir)
    )


def model_province_mortality(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    year: int = LATEST_DEATHS_YEAR,
) -> DataFrame:
    """Predict each province's expected deaths in `year`, training on earlier years."""
    prediction = models.predict_mortality(build_staged_star(spark, data_dir), year)
    return _publish_error_metrics(
        prediction, f"province_mortality_{year}", Lake(spark, lake_dir)
    )
