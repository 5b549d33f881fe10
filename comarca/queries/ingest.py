"""Ingest downloaded text files and workbooks into the landing layer."""

from pyspark.sql import DataFrame, SparkSession

from comarca.functions.codes import matches_glob
from comarca.plans import landing, staging
from comarca.plans.lake import Lake
from comarca.sources.csv_files import ParseResult, classify_lines, rejected_lines
from comarca.sources.datasets import COUNTRY_COL, read_dataset
from comarca.sources.downloads import Downloads, detect_format, parse_downloads
from comarca.sources.records import WORKBOOK_FORMATS, RecordReader


def _read_downloads(spark: SparkSession, data_dir: str, *formats: str) -> Downloads:
    files_df = read_dataset(spark, data_dir, "downloads")
    files_df = (
        files_df.filter(detect_format("content").isin(*formats))
        if formats
        else files_df
    )
    return parse_downloads(files_df, RecordReader(landing.SOURCE_SEPARATOR))


def land_source_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land each download as CSV, quarantine malformed lines and return a per-file report."""
    report_df = landing.land(
        read_dataset(spark, data_dir, "source_lines"), Lake(spark, lake_dir)
    )
    return report_df.select(*landing.REPORT_COLUMNS)


def land_spreadsheet_sources(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Detect each download's format, land both workbooks and text files, and return a per-file report."""
    return landing.land_downloads(
        _read_downloads(spark, data_dir), Lake(spark, lake_dir)
    )


def read_workbook_rows(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each workbook's first sheet as CSV rows. Unreadable workbooks are listed in the lake's reports."""
    downloads = _read_downloads(spark, data_dir, *WORKBOOK_FORMATS)
    landing.report_unusable_downloads(downloads, Lake(spark, lake_dir))
    return landing.preview_records(downloads).drop("verdict")


def read_text_downloads(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return plain and gzip text records with their parse status. Unreadable files are listed in the lake's reports."""
    downloads = _read_downloads(spark, data_dir, "text", "gzip")
    landing.report_unusable_downloads(downloads, Lake(spark, lake_dir))
    return landing.preview_records(downloads)


def restage_landed_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land two batches in the same lake, stage the landed files and report how much data came from the second batch."""
    lake = Lake(spark, lake_dir)
    first_df, second_df = (
        land(spark, data_dir, lake.root)
        for land in (land_source_files, land_spreadsheet_sources)
    )
    staged = staging.stage_landed(
        lake, ParseResult(read_dataset(spark, data_dir, "raw_geography"))
    )
    countries_df = (
        first_df.select(COUNTRY_COL).union(second_df.select(COUNTRY_COL)).distinct()
    )
    return staging.build_freshness_report(
        staged, countries_df, second_df.filter("status = 'landed'")
    )


def landed_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed file to detect numbers that would be read as decimals or text."""
    return landing.column_types(read_dataset(spark, data_dir, "source_lines"))


def parse_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which source lines the landing step would accept or reject."""
    return landing.preview_lines(read_dataset(spark, data_dir, "source_lines"))


def csv_scan_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines that the landing step would quarantine, with their rejection reasons."""
    return rejected_lines(
        classify_lines(
            read_dataset(spark, data_dir, "source_lines"), landing.SOURCE_SEPARATOR
        )
    )


def read_population_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the yearly population files and read them back as one cleaned table. Their codes need no repairs."""
    lake = Lake(spark)
    lines_df = read_dataset(spark, data_dir, "source_lines")
    report_df = landing.land(
        lines_df.filter(matches_glob("file_name", landing.FILE_PATTERNS["population"])),
        lake,
    )
    cleaned_df, _, quarantined_df = staging.clean_landed(lake, report_df, "population")
    staging.get_quarantine_table(lake, "population").replace(quarantined_df)
    return cleaned_df


def population_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header variants across population files, to confirm that columns can be mapped by position."""
    return landing.detect_header_drift(read_dataset(spark, data_dir, "source_lines"))
