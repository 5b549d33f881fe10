"""Reports on municipal population.

The fact table's grain is municipality and year, so each municipality's window partition has only one row per year.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from comarca.functions.codes import composite_code
from comarca.functions.numbers import zero_if_negligible
from comarca.operators import ranking
from comarca.operators.dedupe import sum_columns
from comarca.plans.star import (
    MUNICIPALITY_KEY_COLUMNS,
    PROVINCE_YEAR_KEY,
    POPULATION_MEASURES,
    with_province,
)
from comarca.sources.datasets import COUNTRY_COL, Tables

FACT_TABLE_NAME = "fact_population_municipality"
COUNTRY_YEAR_KEY = (COUNTRY_COL, "ref_year")
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
MIN_TREND_YEARS = 3


def _municipality_year_window() -> WindowSpec:
    return Window.partitionBy(*MUNICIPALITY_KEY_COLUMNS).orderBy("ref_year")


def _with_lag_columns(star: Tables) -> DataFrame:
    lag_cols = {"earlier_year": "ref_year", "earlier_total": "population_total"}
    return star[FACT_TABLE_NAME].withColumns(
        {
            name: F.lag(source_col).over(_municipality_year_window())
            for name, source_col in lag_cols.items()
        }
    )


def province_totals(star: Tables) -> DataFrame:
    """Sum the male, female and total population per province and year."""
    return (
        star[FACT_TABLE_NAME]
        .groupBy(*PROVINCE_YEAR_KEY)
        .agg(*sum_columns(*POPULATION_MEASURES))
    )


def build_hierarchy_rollup(star: Tables) -> DataFrame:
    """Roll up yearly totals by municipality, province, autonomy and country in one scan of the fact table."""
    group_cols = [*COUNTRY_YEAR_KEY, "codauto", "cpro", "mun_number"]
    grouping_sets = [
        group_cols[:length]
        for length in range(len(COUNTRY_YEAR_KEY), len(group_cols) + 1)
    ]
    grouped = with_province(star[FACT_TABLE_NAME], star).groupingSets(
        grouping_sets, *group_cols
    )
    totals = grouped.agg(
        *sum_columns(*POPULATION_MEASURES), F.expr("count(*) AS municipalities")
    )
    level_expr = "nvl2(mun_number, 'municipality', nvl2(cpro, 'province', nvl2(codauto, 'autonomy', 'country')))"
    geo_cols = [f"{level_expr} AS geo_level", "codauto", "cpro", "mun_number"]
    return totals.selectExpr(
        *COUNTRY_YEAR_KEY, *geo_cols, *POPULATION_MEASURES, "municipalities"
    )


def compute_year_over_year(star: Tables) -> DataFrame:
    """Compute each municipality's year-over-year change, which is null if the previous year is missing."""
    previous_total_expr = (
        "IF(earlier_year = ref_year - 1, earlier_total, NULL) AS previous_total"
    )
    return (
        _with_lag_columns(star)
        .selectExpr(
            *MUNICIPALITY_KEY_COLUMNS,
            "ref_year",
            "population_total",
            previous_total_expr,
        )
        .selectExpr("*", "population_total - previous_total AS total_change")
        .selectExpr(
            "*", "try_divide(100d * total_change, previous_total) AS change_pct"
        )
    )


def find_year_gaps(star: Tables) -> DataFrame:
    """Find gaps in each municipality's yearly time series, with the population before and after each gap."""
    return (
        _with_lag_columns(star)
        .filter("ref_year - 1 > earlier_year")
        .selectExpr(
            *MUNICIPALITY_KEY_COLUMNS,
            "earlier_year + 1 AS gap_from",
            "ref_year - 1 AS gap_to",
            "ref_year - 1 - earlier_year AS missing_years",
            "earlier_total AS total_before",
            "population_total AS total_after",
        )
    )


def find_depopulation_streaks(star: Tables) -> DataFrame:
    """Find each municipality's longest streak of consecutive yearly declines, preferring the latest on ties."""
    is_decline_expr = "coalesce(earlier_year = ref_year - 1 AND population_total < earlier_total, false)"
    # A streak starts at the most recent year that was not itself a decline.
    streak_start = F.expr(
        f"IF({is_decline_expr}, NULL, struct(ref_year, population_total))"
    )
    streak_expr = """struct(
        ref_year - start.ref_year AS falling_years, start.ref_year AS start_year, ref_year AS end_year,
        start.population_total AS start_total, population_total AS end_total)"""
    return (
        _with_lag_columns(star)
        .withColumn(
            "start",
            F.last(streak_start, ignorenulls=True).over(_municipality_year_window()),
        )
        .groupBy(*MUNICIPALITY_KEY_COLUMNS)
        .agg(
            F.expr(f"max({streak_expr}) AS longest"),
            F.expr("max(ref_year) AS last_year"),
        )
        .filter("longest.falling_years > 0")
        .selectExpr(
            *MUNICIPALITY_KEY_COLUMNS,
            "longest.*",
            "longest.end_year = last_year AS ongoing",
        )
    )


def forecast_linear_trend(star: Tables) -> DataFrame:
    """Fit a least-squares trend to each municipality's population and forecast one year past its latest data."""
    regression_stats = (
        star[FACT_TABLE_NAME]
        .groupBy(*MUNICIPALITY_KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS years_used"),
            F.expr("regr_slope(population_total, ref_year) AS slope"),
            F.expr("max(ref_year) + 1 AS forecast_year"),
            F.expr("avg(ref_year) AS mean_year"),
            F.expr("avg(population_total) AS mean_total"),
        )
    )
    return regression_stats.filter(f"years_used >= {MIN_TREND_YEARS}").select(
        *MUNICIPALITY_KEY_COLUMNS,
        "years_used",
        zero_if_negligible("slope", 1e-6).alias("yearly_change"),
        "forecast_year",
        zero_if_negligible(
            F.expr("mean_total + slope * (forecast_year - mean_year)"), 1e-6
        ).alias("forecast_total"),
    )


def largest_municipalities(star: Tables, k: int = 10) -> DataFrame:
    """Return the `k` most populous municipalities per country and year, with their share of the national total."""
    population = star[FACT_TABLE_NAME].select(
        *MUNICIPALITY_KEY_COLUMNS, "ref_year", "population_total"
    )
    top_municipalities = ranking.top_k_with_share(
        population,
        COUNTRY_YEAR_KEY,
        "population_total",
        ["cpro", "mun_number"],
        k,
        "size_rank",
        "population_share",
    )
    return top_municipalities.join(
        star["dim_municipality"], list(MUNICIPALITY_KEY_COLUMNS)
    ).select(
        *COUNTRY_YEAR_KEY,
        "size_rank",
        "cpro",
        "mun_number",
        "mun_name",
        "population_total",
        "population_share",
    )


def concentration(star: Tables) -> DataFrame:
    """Compute the exact median, Gini coefficient and `half_count` of inhabited municipalities per country and year."""
    metrics = ranking.compute_concentration(
        star[FACT_TABLE_NAME].filter("population_total > 0"),
        COUNTRY_YEAR_KEY,
        "population_total",
    )
    return metrics.toDF(
        *COUNTRY_YEAR_KEY,
        "municipalities",
        "population_total",
        "median_size",
        "gini",
        "half_count",
    )


def compute_size_quantiles(star: Tables) -> DataFrame:
    """Compute approximate PERCENTILES of municipality population per year, across all countries."""
    approx_percentiles = F.percentile_approx(
        "population_total", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    yearly_stats = (
        star[FACT_TABLE_NAME]
        .groupBy("ref_year")
        .agg(
            F.expr("count(*) AS municipalities"), approx_percentiles.alias("estimates")
        )
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    )
    exploded_df = yearly_stats.select(
        "*", percentile_entries.alias("pct", "population_estimate")
    )
    return exploded_df.select(
        "ref_year", "pct", "municipalities", "population_estimate"
    )


def build_municipality_keys(star: Tables) -> DataFrame:
    """Add a five-digit composite key, unique per country. Rows whose codes do not fit are flagged as `rejected`."""
    keyed_df = star["dim_municipality"].withColumn(
        "mun_key", composite_code(cpro=2, mun_number=3)
    )
    return keyed_df.selectExpr("*", "mun_key IS NULL AS rejected")
