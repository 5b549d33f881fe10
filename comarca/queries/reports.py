"""Reports built directly from staging. They cover all countries, including those that would fail validation."""

from pyspark.sql import DataFrame, SparkSession

from comarca.plans import municipalities
from comarca.plans.lake import Lake
from comarca.plans.reports import dashboards, employment, mortality, population
from comarca.queries.inputs import build_staged_star
from comarca.sources.datasets import read_dataset


def deaths_by_cause_sex_autonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deaths by autonomy, cause and sex for the main dashboard."""
    return dashboards.deaths_by_cause_sex_autonomy(build_staged_star(spark, data_dir))


def sector_share_by_autonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of mean employment shares per autonomy, sector and year."""
    return dashboards.sector_share_by_autonomy(build_staged_star(spark, data_dir))


def population_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of male and female population per country and year."""
    return dashboards.population_by_sex(build_staged_star(spark, data_dir))


def star_join_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the deaths fact table to its dimensions for use in BI tools."""
    return dashboards.denormalize_deaths(build_staged_star(spark, data_dir))


def star_join_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the population fact table to its dimensions for use in BI tools."""
    return dashboards.denormalize_population(build_staged_star(spark, data_dir))


def population_hierarchy_rollup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish a yearly population rollup at municipality, province, autonomy and country level."""
    rollup_df = population.build_hierarchy_rollup(build_staged_star(spark, data_dir))
    return Lake(spark, lake_dir).publish("population_hierarchy", rollup_df)


def population_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's year-over-year population change."""
    return population.compute_year_over_year(build_staged_star(spark, data_dir))


def approx_population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of municipality population per year, across all countries."""
    return population.compute_size_quantiles(build_staged_star(spark, data_dir))


def largest_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest municipalities per country and year, with their share of the national population."""
    return population.largest_municipalities(build_staged_star(spark, data_dir))


def depopulation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's longest streak of consecutive years of population decline."""
    return population.find_depopulation_streaks(build_staged_star(spark, data_dir))


def population_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure population concentration across municipalities, per country and year."""
    return population.concentration(build_staged_star(spark, data_dir))


def municipality_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a key for each municipality that is unique within its country."""
    return population.build_municipality_keys(build_staged_star(spark, data_dir))


def municipality_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's name history, with the years in which each name was valid."""
    return municipalities.build_name_history(
        read_dataset(spark, data_dir, "staged_population")
    )


def municipality_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each municipality an identifier that is stable across code changes."""
    return municipalities.build_lineage(
        read_dataset(spark, data_dir, "staged_population")
    )


def sector_workers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate workers per municipality and sector from province-level employment shares."""
    return employment.estimate_sector_workers(build_staged_star(spark, data_dir))


def weighted_sector_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national employment shares, weighting provinces by population."""
    return employment.compute_weighted_shares(build_staged_star(spark, data_dir))


def deaths_cube(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish a cube of death counts covering every combination of dashboard filters."""
    return Lake(spark, lake_dir).publish(
        "deaths_cube", mortality.deaths_cube(build_staged_star(spark, data_dir))
    )


def province_year_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish population, deaths and the largest sector per province and year."""
    summary_df = mortality.province_year_summary(build_staged_star(spark, data_dir))
    return Lake(spark, lake_dir).publish("province_year_summary", summary_df)


def death_rates_by_autonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sex-specific death rates per 100,000 residents, by autonomy, year and cause."""
    return mortality.compute_death_rates(build_staged_star(spark, data_dir))


def leading_death_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three causes of death per autonomy, year and sex."""
    return mortality.rank_leading_causes(build_staged_star(spark, data_dir))


def excess_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly excess deaths relative to the mean of the previous five years."""
    return mortality.compute_excess_deaths(build_staged_star(spark, data_dir))


def sector_mortality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each sector's employment share and each cause's death rate."""
    return mortality.compute_sector_correlation(build_staged_star(spark, data_dir))
