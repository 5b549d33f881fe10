"""Employment reports. Shares are percentages, so they are averaged or weighted, never summed across regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.dedupe import sum_columns
from comarca.operators.distribution import lookup_join
from comarca.plans.reports.population import province_totals
from comarca.plans.star import FACT_POPULATION, FACT_SECTOR, PROVINCE_YEAR_KEY
from comarca.sources.datasets import COUNTRY_COL, Tables


def _compute_mean_shares(star: Tables) -> DataFrame:
    return (
        star["fact_economic_sector"]
        .groupBy(*FACT_SECTOR.full_key)
        .agg(F.expr("avg(total_value) AS sector_share"))
    )


def estimate_sector_workers(star: Tables) -> DataFrame:
    """Allocate each municipality's population to sectors using its province's employment shares."""
    return lookup_join(
        star["fact_population_municipality"],
        _compute_mean_shares(star),
        PROVINCE_YEAR_KEY,
    ).selectExpr(
        *FACT_POPULATION.full_key,
        "economic_sector",
        "population_total",
        "sector_share",
        "population_total * sector_share / 100 AS estimated_workers",
    )


def compute_weighted_shares(star: Tables) -> DataFrame:
    """Compute national sector shares weighted by province population, along with the unweighted mean."""
    return (
        _compute_mean_shares(star)
        .join(
            province_totals(star).filter("population_total > 0"),
            list(PROVINCE_YEAR_KEY),
        )
        .groupBy(COUNTRY_COL, "ref_year", "economic_sector")
        .agg(
            F.expr("count(*) AS provinces"),
            *sum_columns("population_total"),
            F.expr(
                "sum(sector_share * population_total) / sum(population_total) AS weighted_share"
            ),
            F.expr("avg(sector_share) AS plain_share"),
        )
    )
