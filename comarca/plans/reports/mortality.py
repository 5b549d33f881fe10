"""Mortality reports. Facts are aggregated to a common grain before joining to avoid fan-out."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.functions.numbers import zero_if_negligible
from comarca.operators.cleaning import union_by_name
from comarca.operators.dedupe import max_per_key, sum_columns
from comarca.operators.distribution import lookup_join
from comarca.operators.ranking import top_k_with_share
from comarca.plans.reports.population import province_totals
from comarca.plans.star import (
    ALL_CAUSES,
    ALL_SECTORS,
    ALL_SEXES,
    AUTONOMY_KEY,
    FACT_DEATHS,
    FACT_SECTOR,
    PROVINCE_KEY,
    PROVINCE_YEAR_KEY,
    POPULATION_COLUMN_BY_SEX,
    with_cause_name,
    with_province,
)
from comarca.sources.datasets import COUNTRY_COL, Tables

FILTER_COLUMNS = ("codauto", "ref_year", "sex", "death_cause_code")
BASELINE_YEARS = 5
MIN_BASELINE_YEARS = 3
MIN_CORRELATED_PROVINCES = 3


def _deduplicate_deaths(star: Tables) -> DataFrame:
    return max_per_key(star["fact_deaths"], FACT_DEATHS.full_key)


def aggregate_deaths_by_autonomy(deaths: DataFrame, star: Tables) -> DataFrame:
    """Sum deaths and count fact rows per autonomy, year, sex and cause."""
    grouped = with_province(deaths, star).groupBy(COUNTRY_COL, *FILTER_COLUMNS)
    return grouped.agg(*sum_columns("total_deaths"), F.expr("count(*) AS fact_rows"))


def deaths_cube(star: Tables) -> DataFrame:
    """Aggregate deaths for every subset of FILTER_COLUMNS, excluding source subtotals.

    Rows are pre-aggregated to the finest grain, so the grouping sets expand only those sums.
    """
    detail_df = star["fact_deaths"].filter(
        f"sex != '{ALL_SEXES}' AND death_cause_code != '{ALL_CAUSES}'"
    )
    grouping_sets = [
        [COUNTRY_COL, *subset]
        for size in range(len(FILTER_COLUMNS) + 1)
        for subset in combinations(FILTER_COLUMNS, size)
    ]
    cube = aggregate_deaths_by_autonomy(detail_df, star).groupingSets(
        grouping_sets, COUNTRY_COL, *FILTER_COLUMNS
    )
    return cube.agg(*sum_columns("total_deaths", "fact_rows"))


def compute_death_rates(star: Tables) -> DataFrame:
    """Compute each autonomy's deaths per 100,000 residents of the same sex, using provinces that report both."""
    stack_args = ", ".join(
        f"'{sex}', {population_col}"
        for sex, population_col in POPULATION_COLUMN_BY_SEX.items()
    )
    residents = (
        province_totals(star)
        .selectExpr(
            *PROVINCE_YEAR_KEY,
            f"stack({len(POPULATION_COLUMN_BY_SEX)}, {stack_args}) AS (sex, residents)",
        )
        .filter("residents > 0")
    )
    return (
        with_province(
            lookup_join(
                _deduplicate_deaths(star), residents, [*PROVINCE_YEAR_KEY, "sex"]
            ),
            star,
        )
        .groupBy(COUNTRY_COL, *FILTER_COLUMNS)
        .agg(F.expr("count(*) AS provinces"), *sum_columns("total_deaths", "residents"))
        .selectExpr("*", "100000d * total_deaths / residents AS deaths_per_100k")
    )


def rank_leading_causes(star: Tables, k: int = 3) -> DataFrame:
    """Return the top `k` causes of death per autonomy, year and sex, with their share of all specified causes."""
    group_cols = [*AUTONOMY_KEY, "ref_year", "sex"]
    cause_totals = aggregate_deaths_by_autonomy(
        star["fact_deaths"].filter(f"death_cause_code NOT IN ('{ALL_CAUSES}', '')"),
        star,
    )
    top_causes = top_k_with_share(
        cause_totals,
        group_cols,
        "total_deaths",
        ["death_cause_code"],
        k,
        "cause_rank",
        "cause_share",
    )
    return with_cause_name(top_causes, star).select(
        *group_cols,
        "cause_rank",
        "death_cause_code",
        "death_cause_name",
        "total_deaths",
        "cause_share",
    )


def compute_excess_deaths(star: Tables) -> DataFrame:
    """Compare each year's deaths with the mean of the preceding BASELINE_YEARS, ignoring missing years."""
    series_key = [*PROVINCE_KEY, "sex", "death_cause_code"]
    baseline_window = (
        Window.partitionBy(*series_key)
        .orderBy("ref_year")
        .rangeBetween(-BASELINE_YEARS, -1)
    )
    baseline_year_count = F.count("*").over(baseline_window)
    return (
        _deduplicate_deaths(star)
        .select(
            *series_key,
            "ref_year",
            "total_deaths",
            baseline_year_count.alias("baseline_years"),
            F.when(
                baseline_year_count >= MIN_BASELINE_YEARS,
                F.avg("total_deaths").over(baseline_window),
            ).alias("expected_deaths"),
        )
        .selectExpr(
            "*",
            "total_deaths - expected_deaths AS excess",
            "try_divide(total_deaths, expected_deaths) AS excess_ratio",
        )
    )


def province_year_summary(star: Tables) -> DataFrame:
    """Return population, all-cause deaths and the largest sector for each province and year in any fact table."""
    population = province_totals(star).select(*PROVINCE_YEAR_KEY, "population_total")
    total_deaths_expr = f"IF(sex = '{ALL_SEXES}' AND death_cause_code = '{ALL_CAUSES}', total_deaths, NULL) AS total_deaths"
    sector_rank_expr = f"IF(economic_sector != '{ALL_SECTORS}', struct(0 - total_value AS rank, economic_sector, total_value), NULL)"
    deaths = star["fact_deaths"].selectExpr(*PROVINCE_YEAR_KEY, total_deaths_expr)
    return (
        union_by_name(
            [
                population,
                deaths,
                star["fact_economic_sector"].selectExpr(
                    *PROVINCE_YEAR_KEY, f"{sector_rank_expr} AS top"
                ),
            ]
        )
        .groupBy(*PROVINCE_YEAR_KEY)
        .agg(
            *sum_columns("population_total"),
            F.expr("max(total_deaths) AS total_deaths"),
            F.expr("min(top) AS top"),
        )
        .selectExpr(
            *PROVINCE_YEAR_KEY,
            "population_total",
            "total_deaths",
            "try_divide(1000d * total_deaths, population_total) AS deaths_per_1000",
            "top.economic_sector AS top_sector",
            "top.total_value AS top_share",
        )
    )


def compute_sector_correlation(star: Tables) -> DataFrame:
    """Correlate each sector's share with each cause's death rate per year, across the provinces of all countries."""
    population = (
        province_totals(star)
        .select(*PROVINCE_YEAR_KEY, "population_total")
        .filter("population_total > 0")
    )
    deaths = _deduplicate_deaths(star).filter(f"sex = '{ALL_SEXES}'")
    rates = lookup_join(deaths, population, PROVINCE_YEAR_KEY).selectExpr(
        "*", "total_deaths / population_total AS y"
    )
    sectors = star["fact_economic_sector"].filter(f"economic_sector != '{ALL_SECTORS}'")
    shares = max_per_key(sectors, FACT_SECTOR.full_key).withColumnRenamed(
        "total_value", "x"
    )
    # `corr` raises an error for a constant column, and floating-point error can mask zero variance.
    correlation = F.expr(
        f"""IF(count(*) >= {MIN_CORRELATED_PROVINCES} AND min(x) < max(x) AND min(y) < max(y),
               try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL)"""
    )
    return (
        lookup_join(rates, shares, PROVINCE_YEAR_KEY)
        .groupBy("ref_year", "economic_sector", "death_cause_code")
        .agg(
            F.expr("count(*) AS provinces"),
            zero_if_negligible(correlation, 1e-9).alias("correlation"),
        )
    )
