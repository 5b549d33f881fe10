"""Individual cleaning steps applied to a whole dataset. Most return the input column alongside the result.

Use them to trace which step changed a value without running a job or writing a table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions import codes, numbers, text
from comarca.operators import cleaning as operators
from comarca.operators import dedupe, impute
from comarca.plans import cleaning, landing, star
from comarca.sources.csv_files import parse_table
from comarca.sources.datasets import (
    COUNTRY_COL,
    FILE_KEY,
    RAW_FIELDS,
    read_dataset,
    read_layer,
)

_LINE = (COUNTRY_COL, "line_no")
_FILE_LINE = (*FILE_KEY, "line_no")


def rename_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source population files, assigning column names by position and ignoring their headers.

    A file with the wrong column count, a malformed quote or an overlong line yields a row with a `reason` and no data.
    """
    lines_df = cleaning.population_files(read_dataset(spark, data_dir, "source_lines"))
    parsed_df, rejected_df = parse_table(
        lines_df, RAW_FIELDS["population"], landing.SOURCE_SEPARATOR, skip_lines=2
    )
    return operators.union_by_name([parsed_df, rejected_df.drop("line_text")])


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the staged population columns used by the fact table, leaving values unchanged."""
    return star.select_warehouse_columns(
        read_dataset(spark, data_dir, "staged_population"), star.FACT_POPULATION.columns
    )


def year_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reference year from the name of each raw population file."""
    files_df = (
        read_dataset(spark, data_dir, "raw_population").select(*FILE_KEY).distinct()
    )
    return files_df.withColumn("ref_year", codes.year_in_file_name("file_name"))


def drop_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the first row of each raw population file."""
    raw_df = read_dataset(spark, data_dir, "raw_population")
    return operators.drop_first_rows(raw_df, FILE_KEY, "line_no")


def drop_null_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staged deaths rows with a null province, year or count."""
    return operators.drop_incomplete(
        read_dataset(spark, data_dir, "staged_deaths"), ["cpro", "ref_year", "total"]
    )


def exclude_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out raw deaths rows whose province label is national, foreign or null."""
    raw_df = read_dataset(spark, data_dir, "raw_deaths")
    return operators.drop_labels(
        raw_df, "provincias", cleaning.DEATHS_NON_PROVINCE_LABELS
    )


def repair_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality number before and after repairing the years whose codes are scaled by ten."""
    raw_df = read_dataset(spark, data_dir, "raw_population")
    df = operators.with_columns_evaluated_once(
        raw_df,
        ref_year=codes.year_in_file_name("file_name"),
        parsed=numbers.parse_count("cmun"),
    )
    repaired = cleaning.repair_municipality_number("parsed", "ref_year")
    return df.select(*_FILE_LINE, "ref_year", "cmun", repaired.alias("mun_number"))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast staged employment columns to the warehouse schema, keeping incomplete rows."""
    return star.cast_to_warehouse_types(
        read_dataset(spark, data_dir, "staged_sector"),
        star.FACT_SECTOR.columns,
        "line_no",
    )


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw municipality name before and after removing commas and parentheses."""
    raw_df = read_dataset(spark, data_dir, "raw_population")
    return raw_df.select(
        *_FILE_LINE, "nombre", text.remove_punctuation("nombre").alias("mun_name")
    )


def clean_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw population total as an integer and flag unparseable values."""
    df = operators.with_columns_evaluated_once(
        read_dataset(spark, data_dir, "raw_population"),
        population=numbers.parse_count("pob"),
    )
    is_unparseable = numbers.is_unreadable_count("pob", "population")
    return df.select(
        *_FILE_LINE, "pob", "population", is_unparseable.alias("unreadable")
    )


def parse_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw employment share with both the standard and the decimal-comma parser."""
    return read_dataset(spark, data_dir, "raw_sector").select(
        *_LINE,
        "total",
        numbers.parse_measure("total").alias("as_integer"),
        numbers.parse_decimal_comma("total").alias("as_decimal"),
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each province code in staged deaths to both an integer and a double."""
    return read_dataset(spark, data_dir, "staged_deaths").select(
        *_LINE,
        "cpro",
        numbers.coerce_integer("cpro").alias("as_integer"),
        numbers.coerce_double("cpro").alias("as_double"),
    )


def clean_str(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each staged municipality name and replace nulls with empty strings, as stored in the warehouse."""
    staged_df = read_dataset(spark, data_dir, "staged_population")
    return staged_df.select(
        *_LINE, "mun_name", text.strip_or_empty("mun_name").alias("stored_name")
    )


def split_code_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each province label in the employment dataset into its code and name."""
    df = operators.with_columns_evaluated_once(
        read_dataset(spark, data_dir, "raw_sector"), label=text.strip("provincias")
    )
    code, name = codes.split_code_name("label")
    return df.select(*_LINE, "provincias", code.alias("cpro"), name.alias("cpro_name"))


def parse_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each period in the employment dataset into its year and quarter."""
    year, quarter = codes.split_quarter("periodo")
    raw_df = read_dataset(spark, data_dir, "raw_sector")
    return raw_df.select(
        *_LINE, "periodo", year.alias("ref_year"), quarter.alias("quarter_no")
    )


def split_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cause-of-death label into its code and name."""
    df = operators.with_columns_evaluated_once(
        read_dataset(spark, data_dir, "raw_deaths"), label=text.strip("causa_de_muerte")
    )
    code, name = codes.split_cause("label")
    return df.select(
        *_LINE,
        "causa_de_muerte",
        code.alias("death_cause_code"),
        name.alias("death_cause_name"),
    )


def code_div10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parsed raw province code before and after dividing positive multiples of ten by ten."""
    df = operators.with_columns_evaluated_once(
        read_dataset(spark, data_dir, "raw_population"),
        as_read=numbers.parse_count("cpro"),
    )
    return df.select(
        *_FILE_LINE, "cpro", "as_read", codes.deflate_code("as_read").alias("deflated")
    )


def normalize_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the digits of each lookup entry to a two-digit code, as a suggested fix for unparseable codes."""
    df = operators.with_columns_evaluated_once(
        read_dataset(spark, data_dir, "raw_geography"), digits=codes.digits_of("cpro")
    )
    return df.select(*_LINE, "cpro", codes.normalize_code("digits").alias("normalized"))


def round_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each staged employment share to a whole percent, using half-even rounding."""
    rounded = numbers.round_to_integer(numbers.finite_or_null("total"))
    return read_dataset(spark, data_dir, "staged_sector").select(
        *_LINE, "total", rounded.alias("whole_percent")
    )


def _read_observed_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_provincial_sector(read_dataset(spark, data_dir, "raw_sector"))


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing employment shares using only the mean per province label."""
    imputed_df = impute.fill_with_mean(
        _read_observed_shares(spark, data_dir), "observed", [COUNTRY_COL, "label"]
    )
    return imputed_df.select(*_LINE, "observed", "filled_value")


def impute_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing employment shares using only the mean per country."""
    imputed_df = impute.fill_with_mean(
        _read_observed_shares(spark, data_dir), "observed", [COUNTRY_COL]
    )
    return imputed_df.select(*_LINE, "observed", "filled_value")


def impute_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing employment shares with the pipeline's hierarchical mean and report each value's source."""
    imputed_df = impute.fill_with_hierarchical_mean(
        _read_observed_shares(spark, data_dir), "observed", [COUNTRY_COL], ["label"]
    )
    return imputed_df.select(
        *_LINE,
        "observed",
        "fill_source",
        numbers.round_to_integer("filled_value").alias("total"),
    )


def quarter_to_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean employment shares from observed quarters only, for comparison with the imputed means."""
    return cleaning.compute_yearly_means(
        cleaning.compute_sector_stats(read_dataset(spark, data_dir, "raw_sector"))
    )


def dedupe_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the deaths fact by keeping the maximum count per key. The actual load fails on duplicate keys."""
    complete_df = star.complete_rows(
        star.FACT_DEATHS, read_dataset(spark, data_dir, "staged_deaths")
    )
    return dedupe.max_per_key(complete_df, star.FACT_DEATHS.full_key)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from staged population, keeping the first occurrence."""
    return dedupe.deduplicate_with_position(
        read_dataset(spark, data_dir, "staged_population"), "line_no"
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first raw row per municipality, ordered by file name and line number.

    Deduplication uses the repaired codes, so '1' and '1.0' (parsed as 10) identify the same municipality. Rows
    with missing or unparseable codes are dropped.
    """
    raw_df = cleaning.population_files(read_dataset(spark, data_dir, "raw_population"))
    year = codes.year_in_file_name("file_name")
    parsed_df = operators.with_columns_evaluated_once(
        raw_df,
        cpro=numbers.parse_count("cpro"),
        cmun=numbers.parse_count("cmun"),
        year=year,
    )
    key_exprs = {
        "cpro": cleaning.repair_province_code("cpro"),
        "mun_number": cleaning.repair_municipality_number("cmun", "year"),
    }
    keyed_df = (
        operators.drop_incomplete(parsed_df, ["cpro", "cmun"])
        .withColumns(key_exprs)
        .drop("cmun", "year")
    )
    return dedupe.keep_first(
        keyed_df, [COUNTRY_COL, *key_exprs], ["file_name", "line_no"]
    )


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of autonomies and provinces in each country's cleaned lookup."""
    lookup_df = cleaning.clean_geography(
        read_dataset(spark, data_dir, "raw_geography")
    ).rows
    count_exprs = F.count_distinct("codauto").alias("autonomies"), F.count_distinct(
        "cpro"
    ).alias("provinces")
    return lookup_df.groupBy(COUNTRY_COL).agg(*count_exprs)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipality dimension globally sorted by key."""
    municipalities_df = star.build_table(
        star.DIM_MUNICIPALITY, read_layer(spark, data_dir, "staged")
    )
    return municipalities_df.orderBy(*star.MUNICIPALITY_KEY_COLUMNS)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the province and year columns of the three staged yearly datasets, tagging each row with its source."""
    staged_dfs = read_layer(spark, data_dir, "staged")
    province_year_dfs = {
        name: star.cast_to_warehouse_types(
            staged_dfs[name], star.PROVINCE_YEAR_KEY, "line_no"
        )
        for name in star.DIM_TIME.sources
    }
    return operators.union_with_source(province_year_dfs, "dataset")


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct provinces referenced by any yearly dataset, all of which must exist in the lookup."""
    return (
        operators.drop_incomplete(union_all(spark, data_dir), ["cpro"])
        .select(*star.PROVINCE_KEY)
        .distinct()
    )
