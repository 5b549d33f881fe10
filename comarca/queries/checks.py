"""Data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from comarca.plans import audits, provinces, validation
from comarca.plans.reports import population
from comarca.queries.inputs import read_province_lookup, build_staged_star
from comarca.sources.datasets import read_dataset, read_layer


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key values that would violate a warehouse primary key."""
    return validation.primary_key_violations(build_staged_star(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values that would have no matching parent row in the warehouse."""
    return validation.foreign_key_violations(build_staged_star(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows the load would drop due to nulls in each required numeric column."""
    return validation.staged_nulls(read_layer(spark, data_dir, "staged"))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns whose values exceed the warehouse's text length or integer range limits."""
    return validation.size_violations(build_staged_star(spark, data_dir))


def check_total_is_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population rows whose total does not equal the sum of the male and female counts."""
    return audits.find_population_total_mismatches(build_staged_star(spark, data_dir))


def check_sector_shares_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that employment shares sum to approximately 100 percent for each province and year."""
    return audits.sector_share_sums(build_staged_star(spark, data_dir))


def reconcile_national_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile provincial and foreign deaths against the national totals that are dropped during cleaning."""
    return audits.national_reconciliation(read_dataset(spark, data_dir, "raw_deaths"))


def population_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate population rows the load would merge, and the keys with conflicting values."""
    return audits.population_duplicate_counts(
        read_dataset(spark, data_dir, "staged_population")
    )


def municipality_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing years within each municipality's time series."""
    return population.find_year_gaps(build_staged_star(spark, data_dir))


def unreadable_population_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable numeric values that block a country from being staged."""
    return audits.find_unparseable_numbers(
        read_dataset(spark, data_dir, "raw_population")
    )


def province_code_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the divide-by-ten repair of each raw province code, including matches to the wrong province."""
    return provinces.audit_code_repairs(
        read_dataset(spark, data_dir, "raw_population"),
        read_province_lookup(spark, data_dir),
    )


def top_unparsed_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's 50 most frequent province labels in the deaths file that have no parseable code."""
    return provinces.get_top_unparsed_labels(
        read_dataset(spark, data_dir, "raw_deaths")
    )
