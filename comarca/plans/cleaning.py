"""Cleaning rules that transform each landed dataset into typed staging rows. This module writes no tables.

Each dataset is scanned at most twice: once for summary statistics (counts, means, invalid rows) and once for the rows.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions import codes, numbers
from comarca.functions.text import remove_punctuation, strip
from comarca.operators.cleaning import (
    drop_first_rows,
    drop_incomplete,
    drop_labels,
    with_columns_evaluated_once,
)
from comarca.operators.distribution import lookup_join, repartition_small_input
from comarca.operators.impute import (
    fill_with_hierarchical_mean,
    add_fill_values_to_stats,
    compute_mean_stats,
)
from comarca.plans.landing import FILE_PATTERNS
from comarca.runtime import checkpoint
from comarca.sources.datasets import COUNTRY_COL, FILE_KEY, RAW_FIELDS

# Map each raw integer field to the column that holds its parsed value.
POPULATION_NUMERIC_FIELDS = {
    "cpro": "code",
    "cmun": "mun_number",
    "pob": "population",
    "hombres": "male",
    "mujeres": "female",
}
GEOGRAPHY_NUMERIC_FIELDS = {"codauto": "autonomy", "cpro": "code"}
# A population row is dropped if any of these columns is null. The pairs are checked in this order.
POPULATION_REQUIRED_COLUMNS = (
    ("male", "female"),
    ("nombre", "mun_number"),
    ("code", "provincia"),
)
# Years in which the legacy landing job wrote municipality numbers as decimals, so '73.0' parses as 730.
INFLATED_CODE_YEARS = (2009, 2016)
# Labels that appear in the province column but are not provinces.
NATIONAL_LABEL = "nacional"
DEATHS_NON_PROVINCE_LABELS = (NATIONAL_LABEL, "extranjero")
SECTOR_NON_PROVINCE_LABELS = ("total nacional",)
# Missing death counts are imputed from rows with the same province and cause.
DEATHS_GROUP_KEYS = ("label", "causa_de_muerte")


class CleaningResult(NamedTuple):
    """A dataset's staging rows, its `raw_rows` counts by country and, where applicable, its quarantined rows."""

    rows: DataFrame
    received: DataFrame
    quarantined: DataFrame | None = None


def _parse_numbers(
    raw: DataFrame, fields: dict[str, str], **extra_columns: Column
) -> DataFrame:
    """Parse `fields` as integers and add a `reason` column that names the first unparseable field."""
    parsed = with_columns_evaluated_once(
        raw,
        **{
            parsed_col: numbers.parse_count(field)
            for field, parsed_col in fields.items()
        },
        **extra_columns,
    )
    error_reasons = (
        F.when(numbers.is_unreadable_count(field, parsed_col), f"unreadable {field}")
        for field, parsed_col in fields.items()
    )
    return parsed.withColumn("reason", F.coalesce(*error_reasons))


def _select_quarantined_rows(parsed: DataFrame, dataset: str) -> DataFrame:
    file_name = (
        "file_name" if "file_name" in parsed.columns else "string(NULL) AS file_name"
    )
    record = f"to_json(struct({', '.join(RAW_FIELDS[dataset])})) AS record"
    return parsed.filter("reason IS NOT NULL").selectExpr(
        COUNTRY_COL, file_name, "line_no", "reason", record
    )


def population_files(raw: DataFrame) -> DataFrame:
    """Filter to rows whose file name matches the yearly population file pattern."""
    return raw.filter(codes.matches_glob("file_name", FILE_PATTERNS["population"]))


def _parse_population(rows: DataFrame) -> DataFrame:
    parsed = _parse_numbers(
        rows, POPULATION_NUMERIC_FIELDS, ref_year=codes.year_in_file_name("file_name")
    )
    return parsed.withColumn(
        "reason", F.expr("nvl2(ref_year, reason, 'no year in the file name')")
    )


def parse_valid_population(
    raw: DataFrame, *, repairs: bool, census: DataFrame | None = None
) -> DataFrame:
    """Return the population rows that parse successfully, before incomplete rows are dropped."""
    rows = population_files(raw)
    if repairs:
        rows = drop_first_rows(rows, FILE_KEY, "line_no", census)
    return _parse_population(repartition_small_input(rows, COUNTRY_COL)).filter(
        "reason IS NULL"
    )


def _population_file_stats(raw: DataFrame) -> DataFrame:
    """Return the count and minimum `line_no` of each file's valid rows, plus one `faulty` entry per invalid row."""
    has_parse_error = reduce(
        or_, map(numbers.is_unreadable_count, POPULATION_NUMERIC_FIELDS)
    )
    is_year_missing = F.isnull(codes.year_in_file_name("file_name"))
    is_invalid = is_year_missing | (
        ~numbers.are_plain_counts(*POPULATION_NUMERIC_FIELDS) & has_parse_error
    )
    is_invalid &= codes.matches_glob("file_name", FILE_PATTERNS["population"])
    invalid_record = F.when(
        is_invalid, F.struct("line_no", *RAW_FIELDS["population"])
    ).alias("faulty")
    return checkpoint(
        raw.groupBy(*FILE_KEY, invalid_record).agg(
            F.expr("count(*) AS raw_rows"), F.expr("min(line_no) AS line_no")
        )
    )


def repair_province_code(code: Column | str) -> Column:
    """Recover the two-digit province code from an integer inflated by decimal formatting."""
    return codes.normalize_code(codes.deflate_code(code))


def repair_municipality_number(number: str, year: str) -> Column:
    """Remove the extra trailing digit from municipality numbers in INFLATED_CODE_YEARS."""
    return F.when(
        F.col(year).isin(*INFLATED_CODE_YEARS), numbers.floor_divide(number, 10)
    ).otherwise(F.col(number))


def clean_population(raw: DataFrame, *, repairs: bool) -> CleaningResult:
    """Parse the yearly population files into typed rows and drop incomplete ones. Only the total may be null.

    Set `repairs` for files from the legacy landing job, which wrote codes as decimals. It divides those codes
    by ten and drops each file's first row. This would corrupt files that were landed as text, so the
    parameter has no default.
    """
    required_columns = [name for pair in POPULATION_REQUIRED_COLUMNS for name in pair]
    file_stats = _population_file_stats(raw)
    rows = drop_incomplete(
        parse_valid_population(raw, repairs=repairs, census=file_stats),
        required_columns,
    ).select(
        *FILE_KEY,
        "line_no",
        (
            repair_province_code("code") if repairs else codes.normalize_code("code")
        ).alias("cpro"),
        remove_punctuation("provincia").alias("cpro_name"),
        (
            repair_municipality_number("mun_number", "ref_year").alias("mun_number")
            if repairs
            else "mun_number"
        ),
        remove_punctuation("nombre").alias("mun_name"),
        "population",
        "male",
        "female",
        "ref_year",
    )
    invalid_rows = _parse_population(
        file_stats.filter("faulty IS NOT NULL").select(*FILE_KEY, "faulty.*")
    )
    return CleaningResult(
        rows,
        file_stats.select(COUNTRY_COL, "raw_rows"),
        _select_quarantined_rows(invalid_rows, "population"),
    )


def clean_geography(raw: DataFrame) -> CleaningResult:
    """Parse the province lookup into typed rows. Duplicates and nulls are left for the dimension builds to handle."""
    parsed = _parse_numbers(raw, GEOGRAPHY_NUMERIC_FIELDS)
    rows = parsed.filter("reason IS NULL").select(
        COUNTRY_COL,
        "line_no",
        F.expr("autonomy AS codauto"),
        remove_punctuation("codauto_name").alias("codauto_name"),
        codes.normalize_code("code").alias("cpro"),
        remove_punctuation("cpro_name").alias("cpro_name"),
    )
    return CleaningResult(
        rows,
        raw.selectExpr(COUNTRY_COL, "1L AS raw_rows"),
        _select_quarantined_rows(parsed, "geography"),
    )


def _parse_observations(raw: DataFrame, *, decimal_comma: bool = False) -> DataFrame:
    """Add the trimmed `label` and the parsed `observed` value to sector or deaths rows."""
    observed = (
        numbers.parse_decimal_comma("total")
        if decimal_comma
        else numbers.parse_measure("total")
    )
    return with_columns_evaluated_once(
        raw, label=strip("provincias"), observed=observed
    )


def _raw_row_counts(stats: DataFrame) -> DataFrame:
    return stats.selectExpr(COUNTRY_COL, "observed_rows + missing_rows AS raw_rows")


def parse_provincial_sector(raw: DataFrame) -> DataFrame:
    """Drop national sector rows and add the trimmed `label` and the parsed `observed` share."""
    return _parse_observations(
        drop_labels(raw, "provincias", SECTOR_NON_PROVINCE_LABELS)
    )


def compute_sector_stats(raw: DataFrame, *, decimal_comma: bool = False) -> DataFrame:
    """Run `compute_mean_stats` on quarterly shares by label, sector and year, including national and unparseable rows."""
    year, _ = codes.split_quarter("periodo")
    quarterly_shares = _parse_observations(
        raw, decimal_comma=decimal_comma
    ).withColumns({"economic_sector": F.col("sector_economico"), "ref_year": year})
    return compute_mean_stats(
        quarterly_shares,
        "observed",
        [COUNTRY_COL, "label", "economic_sector", "ref_year"],
    )


def compute_yearly_means(
    stats: DataFrame, fill_value: Column | None = None
) -> DataFrame:
    """Average the quarterly shares per year. Missing shares use `fill_value`, or are ignored if there is none.

    Rows without a province code, a sector or a quarter are dropped.
    """
    cpro, cpro_name = codes.split_code_name("label")
    group_keys = [COUNTRY_COL, "cpro", "cpro_name", "economic_sector", "ref_year"]
    rows = with_columns_evaluated_once(
        stats, cpro=cpro, cpro_name=cpro_name, fill=F.lit(fill_value).cast("double")
    )
    mean_sql = """try_divide(
        sum(coalesce(observed_sum, 0) + coalesce(missing_rows * fill, 0)),
        sum(observed_rows + nvl2(fill, missing_rows, 0))) AS total"""
    return drop_incomplete(rows, group_keys).groupBy(*group_keys).agg(F.expr(mean_sql))


def clean_sector(raw: DataFrame, *, decimal_comma: bool = False) -> CleaningResult:
    """Compute yearly employment shares per province and sector, imputing missing values with the province mean.

    Unless `decimal_comma` is set, shares are whole numbers and imputed values are rounded to match.
    """
    stats = checkpoint(compute_sector_stats(raw, decimal_comma=decimal_comma))
    imputed_stats = add_fill_values_to_stats(
        drop_labels(stats, "label", SECTOR_NON_PROVINCE_LABELS),
        scope=[COUNTRY_COL],
        group=["label"],
    )
    fill_value = (
        F.col("filled_value")
        if decimal_comma
        else numbers.round_to_integer("filled_value")
    )
    return CleaningResult(
        compute_yearly_means(imputed_stats, fill_value), _raw_row_counts(stats)
    )


def _compute_deaths_stats(raw: DataFrame) -> DataFrame:
    return checkpoint(
        compute_mean_stats(
            _parse_observations(raw), "observed", [COUNTRY_COL, *DEATHS_GROUP_KEYS]
        )
    )


def impute_deaths(raw: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Drop national and foreign rows and add an integer `total`, imputing missing values with the group mean."""
    rows = _parse_observations(
        drop_labels(raw, "provincias", DEATHS_NON_PROVINCE_LABELS)
    )
    stats = drop_labels(
        stats or _compute_deaths_stats(raw), "label", DEATHS_NON_PROVINCE_LABELS
    )
    imputed = fill_with_hierarchical_mean(
        rows, "observed", [COUNTRY_COL], DEATHS_GROUP_KEYS, stats
    )
    return imputed.withColumn("total", numbers.round_to_integer("filled_value"))


def clean_deaths(raw: DataFrame) -> CleaningResult:
    """Impute missing deaths and split labels into code and name. Rows without a province code are kept, with nulls."""
    cpro, cpro_name = codes.split_code_name("label")
    cause_code, cause_name = codes.split_cause(strip("causa_de_muerte"))
    stats = _compute_deaths_stats(raw)
    # Split only the distinct causes: split recompiles its regex for every value, and the column has low cardinality.
    causes = stats.select("causa_de_muerte").distinct()
    causes = causes.withColumns(
        {"death_cause_code": cause_code, "death_cause_name": cause_name}
    )
    rows = lookup_join(
        impute_deaths(repartition_small_input(raw, COUNTRY_COL), stats),
        causes,
        ["causa_de_muerte"],
        "left",
    ).select(
        COUNTRY_COL,
        "line_no",
        F.expr("sexo AS sex"),
        numbers.coerce_integer("periodo").alias("ref_year"),
        "total",
        cpro.alias("cpro"),
        cpro_name.alias("cpro_name"),
        "death_cause_code",
        "death_cause_name",
    )
    return CleaningResult(rows, _raw_row_counts(stats))


def clean_dataset(
    dataset: str, raw: DataFrame, *, repairs: bool, decimal_comma: bool = False
) -> CleaningResult:
    """Dispatch to the cleaning function for the named dataset."""
    match dataset:
        case "population":
            return clean_population(raw, repairs=repairs)
        case "geography":
            return clean_geography(checkpoint(raw))
        case "sector":
            return clean_sector(raw, decimal_comma=decimal_comma)
        case "deaths":
            return clean_deaths(raw)
    raise ValueError(f"Unknown dataset: {dataset}")
