"""Models fitted on the star schema: death count imputation, economy clustering, population decline and mortality."""

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.operators.cleaning import drop_incomplete
from comarca.operators.clustering import refine_clusters
from comarca.operators.distribution import lookup_join
from comarca.operators.ranking import distributed_ntile, exact_median
from comarca.operators.regression import fit_linear, fit_logistic
from comarca.operators.two_way import estimate_missing_cells
from comarca.plans.reports.mortality import province_year_summary
from comarca.plans.reports.population import compute_year_over_year
from comarca.plans.star import (
    MUNICIPALITY_KEY_COLUMNS,
    PROVINCE_KEY,
    PROVINCE_YEAR_KEY,
    POPULATION_COLUMN_BY_SEX,
)
from comarca.runtime import checkpoint
from comarca.sources.datasets import COUNTRY_COL, Tables

logger = logging.getLogger(__name__)

# The four sectors that every country reports, keyed by column name.
MAIN_SECTORS = {
    "farming": "Farming",
    "industry": "Industry",
    "building": "Building",
    "services": "Services",
}
# Data entry errors can inflate values tenfold or more. Clip changes so that these outliers do not dominate a fit.
MAX_YEARLY_CHANGE_PCT = 5
MAX_LOG_DEVIATION = 0.5
RECENT_YEARS = 5


class Prediction(NamedTuple):
    """A model's predictions for a held-out year, with its error and that of a naive baseline."""

    rows: DataFrame
    error: float | None
    baseline_error: float | None

    def scorecard(self) -> DataFrame:
        """Return the model and baseline errors as a single-row DataFrame."""
        errors = [
            F.lit(getattr(self, name)).cast("double").alias(name)
            for name in ("error", "baseline_error")
        ]
        return self.rows.sparkSession.range(1, numPartitions=1).select(*errors)


def _log_prediction_error(name: str, prediction: Prediction) -> Prediction:
    logger.info(
        "%s: error %s, baseline %s", name, prediction.error, prediction.baseline_error
    )
    return prediction


def _clip_sql(value: str, limit: float) -> str:
    return f"signum({value}) * least(abs({value}), {limit}d)"


def _pivot_sector_shares(star: Tables, group_keys: tuple[str, ...]) -> DataFrame:
    """Pivot mean shares into one column per sector in MAIN_SECTORS, ignoring values outside 0 to 100."""
    means = (
        F.expr(f"avg(total_value) FILTER (WHERE economic_sector = '{label}') AS {name}")
        for name, label in MAIN_SECTORS.items()
    )
    return (
        star["fact_economic_sector"]
        .filter("total_value BETWEEN 0 AND 100")
        .groupBy(*group_keys)
        .agg(*means)
    )


def impute_missing_deaths(star: Tables, iterations: int = 10) -> DataFrame:
    """Impute missing death counts for each sex and cause from province and year effects."""
    group_keys = [COUNTRY_COL, "sex", "death_cause_code"]
    observed_deaths = (
        star["fact_deaths"]
        .filter(
            F.col("sex").isin(*POPULATION_COLUMN_BY_SEX)
            & (F.col("death_cause_code") != "")
        )
        .groupBy(*group_keys, "cpro", "ref_year")
        .agg(F.expr("greatest(max(total_deaths), 0) AS estimated_deaths"))
    )
    return estimate_missing_cells(
        observed_deaths, group_keys, "cpro", "ref_year", "estimated_deaths", iterations
    )


def economy_types(star: Tables, num_clusters: int = 4) -> DataFrame:
    """Cluster the provinces of all countries by mean sector shares, initialized from quantiles of the services share."""
    provinces = drop_incomplete(_pivot_sector_shares(star, PROVINCE_KEY), MAIN_SECTORS)
    initial_clusters = distributed_ntile(
        provinces, ["services", *PROVINCE_KEY], num_clusters, "cluster_no"
    )
    return refine_clusters(initial_clusters, list(MAIN_SECTORS), "cluster_no")


def _build_decline_features(star: Tables) -> DataFrame:
    """Build features for municipality-years that follow two known years. All features use earlier years only."""
    year_window = Window.partitionBy(*MUNICIPALITY_KEY_COLUMNS).orderBy("ref_year")
    history_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    clipped_change = F.expr(_clip_sql("change_pct", MAX_YEARLY_CHANGE_PCT))
    # Add two pseudo-observations with no change to shrink the averages of short histories toward zero.
    smoothed_year_count = F.count("total_change").over(history_window) + 2
    history_features = compute_year_over_year(star).select(
        *MUNICIPALITY_KEY_COLUMNS,
        "ref_year",
        F.expr("total_change < 0 AS declined"),
        F.lag("total_change").over(year_window).alias("change_before"),
        F.expr("ln(1 + greatest(previous_total, 0)) AS size"),
        F.lag(clipped_change).over(year_window).alias("last_change"),
        (F.sum(clipped_change).over(history_window) / smoothed_year_count).alias(
            "usual_change"
        ),
        (
            F.sum(F.signum("total_change")).over(history_window) / smoothed_year_count
        ).alias("usual_direction"),
    )
    lagged_shares = _pivot_sector_shares(star, PROVINCE_YEAR_KEY).withColumn(
        "ref_year", F.expr("ref_year + 1")
    )
    examples = drop_incomplete(history_features, ["declined", "change_before"]).drop(
        "change_before"
    )
    return lookup_join(examples, lagged_shares, PROVINCE_YEAR_KEY, "left")


def predict_decline(star: Tables, year: int) -> Prediction:
    """Predict the probability that each municipality's population declines in `year`, training on earlier years.

    The error is the Brier score. The baseline always predicts the decline rate of the training data.
    """
    examples = checkpoint(_build_decline_features(star).filter(f"ref_year <= {year}"))
    features = ["size", "last_change", "usual_change", "usual_direction", *MAIN_SECTORS]
    model = fit_logistic(examples.filter(f"ref_year < {year}"), features, "declined")
    held_out = examples.filter(f"ref_year = {year}")
    predictions = held_out.select(
        *MUNICIPALITY_KEY_COLUMNS, "declined", model.probability().alias("probability")
    )
    brier_exprs = (
        f"avg(pow({estimate} - int(declined), 2))"
        for estimate in ("probability", f"double({model.label_mean})")
    )
    return _log_prediction_error(
        f"Population decline in {year}",
        Prediction(predictions, *predictions.selectExpr(*brier_exprs).first()),
    )


def _build_mortality_features(star: Tables) -> DataFrame:
    """Build province-year rows with the log death rate, two estimates of it from earlier deaths, and sector shares."""
    year_window = Window.partitionBy(*PROVINCE_KEY).orderBy("ref_year")
    history_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = year_window.rowsBetween(-RECENT_YEARS, -1)
    rates = (
        province_year_summary(star)
        .filter("population_total > 0 AND total_deaths >= 0")
        .selectExpr(
            *PROVINCE_YEAR_KEY,
            "population_total",
            "total_deaths",
            "ln(total_deaths + 0.5d) AS log_deaths",
        )
        .selectExpr("*", "log_deaths - ln(population_total) AS rate")
    )
    rate_estimates = {
        "usual_rate": F.percentile("rate", 0.5).over(history_window),
        "rate_if_deaths_hold": F.percentile("log_deaths", 0.5).over(recent_window)
        - F.ln("population_total"),
    }
    return rates.withColumns(rate_estimates).join(
        _pivot_sector_shares(star, PROVINCE_YEAR_KEY), list(PROVINCE_YEAR_KEY), "left"
    )


def predict_mortality(star: Tables, year: int) -> Prediction:
    """Predict each province's deaths in `year` from that year's population and employment and from earlier deaths.

    The target is the deviation of the log death rate from the province's historical median. The error is the
    median absolute log error. The baseline applies the median death rate of earlier years to every province.
    """
    examples = checkpoint(_build_mortality_features(star).filter(f"ref_year <= {year}"))
    global_rate = (
        exact_median(
            examples.filter(f"ref_year < {year}"), "total_deaths / population_total"
        )
        or 0.0
    )
    global_log_rate = f"double('{math.log(global_rate) if global_rate else -math.inf}')"
    reference_log_rate = f"coalesce(usual_rate, {global_log_rate})"
    deviations = {
        "deviation": f"rate - {reference_log_rate}",
        "recent_drift": f"coalesce(rate_if_deaths_hold - {reference_log_rate}, 0)",
        "peculiarity": f"{reference_log_rate} - {global_log_rate}",
    }
    columns = {
        name: F.expr(_clip_sql(value, MAX_LOG_DEVIATION))
        for name, value in deviations.items()
    }
    # A province's history already reflects its economy, so sector shares matter far more for provinces without one.
    columns |= {
        f"{name}_if_new": F.expr(f"IF(usual_rate IS NULL, {name}, NULL)")
        for name in MAIN_SECTORS
    }
    examples = examples.withColumns(columns)
    features = [name for name in (*columns, *MAIN_SECTORS) if name != "deviation"]
    model = fit_linear(examples.filter(f"ref_year < {year}"), features, "deviation")

    prediction_sql = f"population_total * exp({reference_log_rate} + {_clip_sql('score', MAX_LOG_DEVIATION)}) AS predicted_deaths"
    held_out = examples.filter(f"ref_year = {year}").withColumn("score", model.score())
    predictions = held_out.selectExpr(
        *PROVINCE_KEY, "population_total", "total_deaths", prediction_sql
    )
    estimates = ("predicted_deaths", f"population_total * double('{global_rate!r}')")
    errors = (
        exact_median(predictions, f"abs(log1p({estimate}) - log1p(total_deaths))")
        for estimate in estimates
    )
    return _log_prediction_error(
        f"Mortality in {year}", Prediction(predictions, *errors)
    )
