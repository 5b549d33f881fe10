"""Data quality audits of the cleaning and loading steps, and reconciliation checks on totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions import numbers
from comarca.functions.codes import year_in_file_name
from comarca.functions.text import is_label, remove_punctuation, strip
from comarca.operators.cleaning import (
    drop_incomplete,
    is_complete,
    with_columns_evaluated_once,
)
from comarca.operators.dedupe import sum_columns
from comarca.plans import cleaning
from comarca.plans.cleaning import POPULATION_NUMERIC_FIELDS
from comarca.plans.star import (
    ALL_SECTORS,
    FACT_POPULATION,
    PROVINCE_YEAR_KEY,
    POPULATION_MEASURES,
    cast_to_warehouse_types,
)
from comarca.sources.datasets import COUNTRY_COL, FILE_KEY, Tables

SHARE_SUM_RANGE = (98, 102)


def find_unparseable_numbers(raw_population: DataFrame) -> DataFrame:
    """Return the `column_name` and `raw_text` of every unparseable value that would quarantine its row."""
    candidates_df = raw_population.filter(
        ~numbers.are_plain_counts(*POPULATION_NUMERIC_FIELDS)
    )
    unpivoted_df = candidates_df.unpivot(
        [*FILE_KEY, "line_no"],
        list(POPULATION_NUMERIC_FIELDS),
        "column_name",
        "raw_text",
    )
    return unpivoted_df.filter(numbers.is_unreadable_count("raw_text"))


def population_file_profile(raw_population: DataFrame) -> DataFrame:
    """Count each population file's rows, missing numeric values, and distinct province names after its first row."""
    null_aggs = {
        f"{field}_nulls": F.count_if(numbers.is_missing_count(field))
        for field in POPULATION_NUMERIC_FIELDS
    }
    province_stats = (
        cleaning.population_files(raw_population)
        .groupBy(*FILE_KEY, remove_punctuation("provincia").alias("name"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(line_no) AS first_line"),
            *(count.alias(name) for name, count in null_aggs.items()),
        )
    )
    # Excluding the first row lowers the distinct count only if its name appears in no other row.
    province_count = F.expr(
        "count(name) - int(min_by(name IS NOT NULL AND row_count = 1, first_line)) AS province_names"
    )
    file_stats = province_stats.groupBy(*FILE_KEY).agg(
        *sum_columns("row_count", *null_aggs), province_count
    )
    return file_stats.select(
        *FILE_KEY,
        year_in_file_name("file_name").alias("ref_year"),
        "row_count",
        *null_aggs,
        "province_names",
    )


def population_drop_counts(raw_population: DataFrame, *, repairs: bool) -> DataFrame:
    """Count rows per country before and after each null filter in population cleaning, in a single pass."""
    step_exprs, before_predicate = [], "true"
    for step_no, (first_col, second_col) in enumerate(
        cleaning.POPULATION_REQUIRED_COLUMNS, start=1
    ):
        after_predicate = f"{before_predicate} AND {first_col} IS NOT NULL AND {second_col} IS NOT NULL"
        step_exprs.append(f"""struct(
                {step_no} AS step_no,
                count_if({before_predicate}) AS rows_before,
                count_if({before_predicate} AND {first_col} IS NULL) AS first_nulls,
                count_if({before_predicate} AND {second_col} IS NULL) AS second_nulls,
                count_if({after_predicate}) AS rows_after)""")
        before_predicate = after_predicate
    by_country = cleaning.parse_valid_population(
        raw_population, repairs=repairs
    ).groupBy(COUNTRY_COL)
    return by_country.agg(F.expr(f"array({', '.join(step_exprs)}) AS steps")).select(
        COUNTRY_COL, F.inline("steps")
    )


def population_duplicate_counts(staged_population: DataFrame) -> DataFrame:
    """Count each country's duplicate rows and keys with conflicting measures, considering only complete rows."""
    df = cast_to_warehouse_types(staged_population, FACT_POPULATION.columns)
    df = df.withColumn("complete", is_complete(FACT_POPULATION.columns))
    conflict_predicate = " OR ".join(
        f"min({measure}) < max({measure})" for measure in POPULATION_MEASURES
    )
    key_stats = df.groupBy(*FACT_POPULATION.full_key, "complete").agg(
        F.expr("count_if(complete) AS copies"),
        F.expr(f"complete AND ({conflict_predicate}) AS conflicting"),
    )
    return key_stats.groupBy(COUNTRY_COL).agg(
        F.expr("sum(copies) AS complete_rows"),
        F.expr("sum(copies) - count_if(complete) AS duplicate_rows"),
        F.expr("count_if(copies > 1) AS repeated_keys"),
        F.expr("count_if(conflicting) AS conflicting_keys"),
    )


def deaths_imputation_trace(raw_deaths: DataFrame) -> DataFrame:
    """Report whether each deaths row's count was observed or imputed from its group or country mean."""
    fill_source_sql = "replace(fill_source, 'scope', 'country') AS fill_source"
    imputed_df = cleaning.impute_deaths(raw_deaths)
    return imputed_df.selectExpr(
        COUNTRY_COL, "line_no", "observed", fill_source_sql, "filled_value", "total"
    )


def national_reconciliation(raw_deaths: DataFrame) -> DataFrame:
    """Reconcile each published national total against the sum of its component rows."""
    keys = ["causa_de_muerte", "sexo", "periodo"]
    parsed_df = with_columns_evaluated_once(
        drop_incomplete(raw_deaths, [*keys, "provincias"]),
        national=is_label("provincias", [cleaning.NATIONAL_LABEL]),
        deaths=numbers.parse_measure("total"),
    )
    return (
        parsed_df.groupBy(COUNTRY_COL, *(strip(name).alias(name) for name in keys))
        .agg(
            F.expr("max(deaths) FILTER (WHERE national) AS national_total"),
            F.expr("count_if(NOT national) AS component_rows"),
            F.expr("count_if(NOT national AND deaths IS NULL) AS missing_rows"),
            F.expr(
                "coalesce(sum(deaths) FILTER (WHERE NOT national), 0) AS component_total"
            ),
        )
        .filter("national_total IS NOT NULL")
        .selectExpr("*", "national_total - component_total AS difference")
    )


def find_population_total_mismatches(star_tables: Tables) -> DataFrame:
    """Return the population rows whose total does not equal males plus females, with the `difference`."""
    difference_sql = "population_total - (male_total + female_total) AS difference"
    return (
        star_tables["fact_population_municipality"]
        .selectExpr("*", difference_sql)
        .filter("difference != 0")
    )


def sector_share_sums(star_tables: Tables) -> DataFrame:
    """Sum the sector shares per province and year, and flag whether each sum is within SHARE_SUM_RANGE."""
    return (
        star_tables["fact_economic_sector"]
        .filter(f"economic_sector != '{ALL_SECTORS}'")
        .groupBy(*PROVINCE_YEAR_KEY)
        .agg(
            F.expr("count(DISTINCT economic_sector) AS sectors"),
            F.expr("sum(total_value) AS share_sum"),
        )
        .withColumn("in_range", F.round("share_sum", 6).between(*SHARE_SUM_RANGE))
    )
