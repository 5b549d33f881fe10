"""The three dashboards, their publication after a load, and denormalized extracts for reporting tools."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.cleaning import union_by_name
from comarca.operators.dedupe import sum_columns
from comarca.operators.distribution import KeySet
from comarca.plans.star import (
    AUTONOMY_KEY,
    MUNICIPALITY_KEY_COLUMNS,
    POPULATION_MEASURES,
    with_autonomy_name,
    with_cause_name,
    with_province,
)
from comarca.plans.warehouse import Warehouse, get_loaded_countries
from comarca.runtime import run_concurrently
from comarca.sources.datasets import COUNTRY_COL, Tables


def deaths_by_cause_sex_autonomy(star: Tables) -> DataFrame:
    """Sum deaths across all years per autonomy, cause and sex. Source subtotals remain separate rows."""
    group_cols = [*AUTONOMY_KEY, "death_cause_code", "sex"]
    totals = (
        with_province(star["fact_deaths"], star)
        .groupBy(*group_cols)
        .agg(*sum_columns("total_deaths"))
    )
    enriched_df = with_cause_name(with_autonomy_name(totals, star), star)
    return enriched_df.select(
        *group_cols, "codauto_name", "death_cause_name", "total_deaths"
    )


def sector_share_by_autonomy(star: Tables) -> DataFrame:
    """Return the unweighted mean of provincial employment shares per autonomy, sector and year."""
    group_cols = [*AUTONOMY_KEY, "economic_sector", "ref_year"]
    shares = (
        with_province(star["fact_economic_sector"], star)
        .groupBy(*group_cols)
        .agg(
            F.expr("avg(total_value) AS mean_share"),
            F.expr("count(DISTINCT cpro) AS provinces"),
        )
    )
    return with_autonomy_name(shares, star).select(
        *group_cols, "codauto_name", "mean_share", "provinces"
    )


def population_by_sex(star: Tables) -> DataFrame:
    """Return the male, female and total population per country and year."""
    return (
        star["fact_population_municipality"]
        .groupBy(COUNTRY_COL, "ref_year")
        .agg(
            *sum_columns("male_total", "female_total", "population_total"),
            F.expr("count(*) AS municipalities"),
        )
        .selectExpr(
            "*", "try_divide(female_total, male_total + female_total) AS female_share"
        )
    )


# Dashboard name -> (report function, column summed as a control total to verify it was fully published).
DASHBOARDS = {
    "deaths_by_cause_sex_autonomy": (deaths_by_cause_sex_autonomy, "total_deaths"),
    "sector_share_by_autonomy": (sector_share_by_autonomy, "provinces"),
    "population_by_sex": (population_by_sex, "population_total"),
}


def publish(findings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the dashboards for the countries that a load replaced, leaving other countries unchanged.

    Returns the published row count and control total for each dashboard and each country in that load.
    """
    loaded_countries = KeySet(get_loaded_countries(findings))
    star = warehouse.read(loaded_countries)

    def publish_dashboard(name: str) -> DataFrame:
        build_report, control_col = DASHBOARDS[name]
        published_df = warehouse.lake.publish(
            name, build_report(star), loaded_countries.keys
        )
        return published_df.selectExpr(
            COUNTRY_COL, f"'{name}' AS report", f"{control_col} AS control_total"
        )

    counts = (
        union_by_name(
            run_concurrently(
                warehouse.spark,
                (partial(publish_dashboard, name) for name in DASHBOARDS),
            )
        )
        .groupBy(COUNTRY_COL, "report")
        .agg(F.expr("count(*) AS published_rows"), *sum_columns("control_total"))
    )
    countries = findings.selectExpr(
        COUNTRY_COL, "status = 'loaded' AS refreshed"
    ).distinct()
    expected_reports = countries.select(
        COUNTRY_COL, F.explode(F.lit(list(DASHBOARDS))).alias("report"), "refreshed"
    )
    return expected_reports.join(counts, [COUNTRY_COL, "report"], "left").fillna(0)


def denormalize_deaths(star: Tables) -> DataFrame:
    """Join province, autonomy and cause names onto the deaths fact, keeping only known provinces."""
    enriched_df = with_cause_name(
        with_autonomy_name(with_province(star["fact_deaths"], star, "cpro_name"), star),
        star,
    )
    geo_cols = [*AUTONOMY_KEY, "codauto_name", "cpro", "cpro_name"]
    return enriched_df.select(
        *geo_cols,
        "ref_year",
        "sex",
        "death_cause_code",
        "death_cause_name",
        "total_deaths",
    )


def denormalize_population(star: Tables) -> DataFrame:
    """Join municipality, province and autonomy names onto the population fact, keeping only known provinces."""
    fact_df = star["fact_population_municipality"].join(
        star["dim_municipality"], list(MUNICIPALITY_KEY_COLUMNS)
    )
    enriched_df = with_autonomy_name(with_province(fact_df, star, "cpro_name"), star)
    return enriched_df.select(
        *MUNICIPALITY_KEY_COLUMNS,
        "ref_year",
        "codauto",
        "codauto_name",
        "cpro_name",
        "mun_name",
        *POPULATION_MEASURES,
    )
