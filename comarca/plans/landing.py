"""Landing: convert semicolon-delimited downloads to CSV with values unchanged, and quarantine malformed lines.

Each landed file is a partition directory, landed/country_id=N/file_name=NAME, so large files can be written in parallel.
Each line is prefixed with its source line number, which preserves the order across part files.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comarca.functions.codes import matches_glob, year_in_file_name
from comarca.functions.delimited import (
    change_separator,
    count_empty_fields,
    is_well_quoted,
    split_fields,
)
from comarca.operators.cleaning import union_by_name
from comarca.operators.distribution import (
    KeySet,
    cluster_by,
    lookup_join,
    repartition_small_input,
)
from comarca.operators.profile import infer_types
from comarca.plans.lake import Lake
from comarca.runtime import checkpoint, new_folder, run_concurrently
from comarca.sources.csv_files import (
    QUOTE_ESCAPE_OPTIONS,
    NO_CHECKSUM_FS_OPTIONS,
    TOO_MANY_FIELDS,
    ParseResult,
    classify_lines,
    count_line_fields,
    infer_file_layouts,
    classify_lines_by_layout,
    get_nth_line_per_file,
    parse_table,
    read_lines,
    rejected_lines,
)
from comarca.sources.datasets import COUNTRY_COL, FILE_KEY, RAW_FIELDS
from comarca.sources.downloads import DOWNLOAD_KEY, Downloads
from comarca.sources.tables import StoredTable

SOURCE_SEPARATOR = ";"
LINE_BREAKS = "\r\n"
# File name glob pattern for each downloaded dataset.
FILE_PATTERNS = {
    "population": "pobmun*.csv*",
    "sector": "economic_sector_province.csv",
    "deaths": "death_causes_province.csv",
}
REPORT_COLUMNS = (
    *FILE_KEY,
    "status",
    "column_count",
    "landed_rows",
    "rejected_lines",
    "missing_cells",
)
LINES_PER_PIECE = 25_000
# Below this many lines, shuffling is cheaper than writing a separate part file.
MIN_LINES_PER_PART = 5_000


def get_landed_table(lake: Lake) -> StoredTable:
    """Return the table of landed files, with one row per line."""
    return lake.table(
        "landed",
        "country_id long, file_name string, value string",
        partition_by=FILE_KEY,
        sort_by=("line_no",),
        clustered=False,
        file_format="text",
        # Skip checksum files: most downloads are small, so each would cost as much to create as the data file.
        options={"lineSep": "\n", **NO_CHECKSUM_FS_OPTIONS},
    )


def get_quarantine_table(lake: Lake) -> StoredTable:
    """Return the table of lines rejected during landing."""
    schema = "country_id long, file_name string, line_no long, reason string, line_text string"
    return lake.table("quarantine/landing", schema)


def get_file_index_table(lake: Lake) -> StoredTable:
    """Return the index with one row per landed file, which lets cleaning run independently of landing."""
    metrics_ddl = ", ".join(
        f"{name} long" for name in (*REPORT_COLUMNS[3:], "first_line", "second_line")
    )
    return lake.table(
        "landed_index",
        f"country_id long, file_name string, status string, {metrics_ddl}",
    )


def _format_landed_line(line_breaks: str = LINE_BREAKS) -> Column:
    padding = F.expr("repeat(',', int(column_count - field_count))")
    return F.concat(
        change_separator("line_text", SOURCE_SEPARATOR, ",", line_breaks), padding
    )


def preview_lines(lines: DataFrame, line_breaks: str = "") -> DataFrame:
    """Return each line's `verdict` and the text it would be landed as, without writing anything."""
    return classify_lines(lines, SOURCE_SEPARATOR).select(
        *FILE_KEY,
        "line_no",
        "verdict",
        F.expr(
            "CAST(IF(verdict = 'failed', NULL, field_count) AS BIGINT) AS field_count"
        ),
        F.when(
            F.expr("verdict NOT IN ('failed', 'long')"),
            _format_landed_line(line_breaks),
        ).alias("landed_text"),
    )


def preview_records(downloads: Downloads) -> DataFrame:
    """Run `preview_lines` on the records of every readable download, keyed by `download` and `record_no`."""
    lines = preview_lines(
        downloads.records.withColumnRenamed("download", "file_name"), LINE_BREAKS
    )
    return lines.withColumnsRenamed({"file_name": "download", "line_no": "record_no"})


def _build_file_report(layouts: DataFrame, classified: DataFrame) -> DataFrame:
    metrics = {
        "column_count": "max(column_count)",
        "landed_rows": "count_if(verdict IN ('ok', 'short'))",
        "rejected_lines": "count_if(verdict = 'long')",
        "missing_cells": "sum(IF(verdict IN ('ok', 'short'), column_count - field_count + empty_fields, 0))",
        "first_line": "min(line_no)",
        "second_line": "min(line_no) FILTER (WHERE verdict != 'header')",
    }
    empty_fields = count_empty_fields("line_text", SOURCE_SEPARATOR)
    lines_by_file = (
        classified.filter("verdict != 'failed'")
        .withColumn("empty_fields", empty_fields)
        .groupBy(*FILE_KEY)
    )
    file_metrics = lines_by_file.agg(
        *(F.expr(f"bigint({agg_sql}) AS {name}") for name, agg_sql in metrics.items())
    )
    files = layouts.select(*FILE_KEY).join(file_metrics, list(FILE_KEY), "left")
    return files.selectExpr(
        *FILE_KEY, "nvl2(column_count, 'landed', 'failed') AS status", *metrics
    )


def _checkpoint_to_small_files(lines: DataFrame) -> DataFrame:
    """Materialize `lines` as small Parquet files in the shared directory.

    Spark packs a limited number of files into each task. This bounds the data a task sorts for a write,
    regardless of the input split size.
    """
    checkpoint_dir = new_folder(lines.sparkSession)
    lines.write.option("maxRecordsPerFile", LINES_PER_PIECE).parquet(checkpoint_dir)
    return lines.sparkSession.read.schema(lines.schema).parquet(checkpoint_dir)


def _get_layouts_with_scatter_flag(lines_with_counts: DataFrame) -> DataFrame:
    """Run `infer_file_layouts` and flag files as `scattered` if they span several partitions with few lines each."""
    partition_count = F.count_distinct("task")
    is_scattered = (partition_count > 1) & (
        F.count("*") < partition_count * MIN_LINES_PER_PART
    )
    return infer_file_layouts(
        lines_with_counts.withColumn("task", F.spark_partition_id()),
        is_scattered.alias("scattered"),
    )


def _build_landed_lines(lines_with_counts: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build the rows of the landed table. Only scattered files are shuffled; the rest keep their partitioning."""

    def select_accepted_lines(file_filter: str) -> DataFrame:
        lines = classify_lines_by_layout(
            lines_with_counts, layouts.filter(file_filter)
        ).filter("verdict NOT IN ('failed', 'long')")
        return lines.select(
            *FILE_KEY,
            "line_no",
            F.concat_ws(",", "line_no", _format_landed_line()).alias("value"),
        )

    return union_by_name(
        [
            select_accepted_lines("NOT scattered"),
            cluster_by(select_accepted_lines("scattered"), COUNTRY_COL),
        ]
    )


def land(lines: DataFrame, lake: Lake) -> DataFrame:
    """Land each valid file, overwriting any with the same name. Other files are kept, even if their new version fails.

    `lines` is read and parsed once. Returns one row per file, with the schema of `get_file_index_table`.
    """
    lines_with_counts = _checkpoint_to_small_files(
        count_line_fields(repartition_small_input(lines, *FILE_KEY), SOURCE_SEPARATOR)
    )
    layouts = checkpoint(_get_layouts_with_scatter_flag(lines_with_counts))
    classified = classify_lines_by_layout(lines_with_counts, layouts)
    landed_lines = _build_landed_lines(lines_with_counts, layouts)
    input_file_keys = KeySet(layouts.select(*FILE_KEY))
    report, *_ = run_concurrently(
        lake.spark,
        [
            lambda: checkpoint(_build_file_report(layouts, classified)),
            lambda: get_landed_table(lake).replace_partitions(landed_lines),
            lambda: get_quarantine_table(lake).replace(
                rejected_lines(classified), input_file_keys
            ),
        ],
    )
    index_entries = report.filter("status = 'landed'")
    get_file_index_table(lake).replace(
        index_entries, KeySet(index_entries.select(*FILE_KEY))
    )
    return report


def report_unusable_downloads(downloads: Downloads, lake: Lake) -> DataFrame:
    """Name the downloads that cannot be landed in reports/unusable_downloads, until a sound edition comes."""
    catalog = downloads.catalog
    return lake.publish(
        "unusable_downloads",
        catalog.filter("problem IS NOT NULL"),
        catalog.select(*DOWNLOAD_KEY),
    )


def land_downloads(downloads: Downloads, lake: Lake) -> DataFrame:
    """Land both text files and workbooks. Returns REPORT_COLUMNS plus each file's download name and format."""
    catalog = downloads.catalog
    report_unusable_downloads(downloads, lake)
    landing_report = land(downloads.lines, lake)
    report = union_by_name(
        [
            catalog.filter("problem IS NULL").join(landing_report, list(FILE_KEY)),
            catalog.filter("problem IS NOT NULL"),
        ]
    )
    return report.withColumn("status", F.coalesce("problem", "status")).select(
        COUNTRY_COL, "download", "file_format", *REPORT_COLUMNS[1:]
    )


def get_landed_files(report: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's landed files from `report`, with a `reason` for those that cannot be read as that dataset."""
    expected_column_count = len(RAW_FIELDS[dataset])
    reason = F.when(
        F.col("column_count") != expected_column_count,
        f"file does not have {expected_column_count} columns",
    )
    if dataset == "population":
        reason = reason.when(
            F.isnull(year_in_file_name("file_name")), "no year in the file name"
        )
    files = report.filter("status = 'landed'").filter(
        matches_glob("file_name", FILE_PATTERNS[dataset])
    )
    return files.withColumn("reason", reason)


def scan_landed_records(lake: Lake, countries: KeySet | None = None) -> DataFrame:
    """Read all landed files with positional column names, so that every dataset can share one file listing.

    If `countries` is given, the directories of other countries are not listed.
    """
    landed_table = get_landed_table(lake)
    fields_ddl = ", ".join(
        f"field_{index} string" for index in range(max(map(len, RAW_FIELDS.values())))
    )
    schema = StructType.fromDDL(
        f"line_no string, {fields_ddl}, country_id long, file_name string"
    )
    options = {**landed_table.options, **QUOTE_ESCAPE_OPTIONS, "multiLine": "true"}
    return replace(
        landed_table, schema=schema, file_format="csv", options=options
    ).read(countries)


def read_landed(
    lake: Lake, report: DataFrame, dataset: str, records: DataFrame | None = None
) -> DataFrame:
    """Read the data rows of a dataset's usable landed files as strings, assigning column names by position.

    Population files have a title above their header, so their data starts one line later. Pass `records` from
    `scan_landed_records` to avoid listing the files again.
    """
    rows = (records or scan_landed_records(lake)).filter(
        matches_glob("file_name", FILE_PATTERNS[dataset])
    )
    field_aliases = (
        f"field_{index} AS {name}" for index, name in enumerate(RAW_FIELDS[dataset])
    )
    rows = rows.selectExpr(*FILE_KEY, "bigint(line_no) AS line_no", *field_aliases)

    header_line_col = "second_line" if dataset == "population" else "first_line"
    usable_files = (
        get_landed_files(report, dataset)
        .filter("reason IS NULL")
        .select(*FILE_KEY, header_line_col)
    )
    return (
        lookup_join(rows, usable_files, FILE_KEY)
        .filter(f"line_no > {header_line_col}")
        .drop(header_line_col)
    )


def read_external(
    lake: Lake, folder: str, dataset: str, encoding: str = "UTF-8"
) -> ParseResult:
    """Read a dataset's raw rows from files that did not pass through `land`, and quarantine malformed lines.

    These are the manually maintained, semicolon-delimited province lookups and CSV files from another landing job.
    The returned rejects include only the lines that cause a whole file to fail.
    """
    lines = read_lines(lake.spark, folder, FILE_PATTERNS.get(dataset, "*"), encoding)
    separator = SOURCE_SEPARATOR if dataset == "geography" else ","
    rows, rejected = parse_table(
        lines,
        RAW_FIELDS[dataset],
        separator,
        skip_lines=2 if dataset == "population" else 1,
    )
    countries = KeySet(lines.select(COUNTRY_COL).distinct())
    lake.table(f"quarantine/external_{dataset}", rejected.schema).replace(
        rejected, countries
    )
    return ParseResult(rows, rejected.filter(F.col("reason") != TOO_MANY_FIELDS))


def column_types(lines: DataFrame) -> DataFrame:
    """Infer the column types of each file that would be landed, ignoring its title and header lines."""
    classified = classify_lines(lines, SOURCE_SEPARATOR).filter(
        "verdict NOT IN ('failed', 'long')"
    )
    population_lines = lines.filter(
        matches_glob("file_name", FILE_PATTERNS["population"])
    )
    rows = lookup_join(
        classified,
        get_nth_line_per_file(population_lines, 2).selectExpr(
            *FILE_KEY, "line_no AS second_line"
        ),
        FILE_KEY,
        "left",
    )
    padding = F.expr("array_repeat('', column_count - field_count)")
    cells = rows.select(
        *FILE_KEY,
        F.expr(
            "verdict != 'header' AND line_no IS DISTINCT FROM second_line AS is_data"
        ),
        F.posexplode(F.concat(split_fields("line_text", SOURCE_SEPARATOR), padding)),
    )
    return infer_types(
        cells.withColumn("field_no", F.expr("pos + 1L")),
        [*FILE_KEY, "field_no"],
        "col",
        "int(is_data)",
    )


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """List each spelling of each population column header, with its file count and first and last file."""
    lines = lines.filter(matches_glob("file_name", FILE_PATTERNS["population"]))
    fields = split_fields("line_text", SOURCE_SEPARATOR)
    failed_files = (
        lines.filter(~is_well_quoted("line_text", SOURCE_SEPARATOR))
        .select(*FILE_KEY)
        .distinct()
    )
    headers = (
        get_nth_line_per_file(lines, 2)
        .join(failed_files, list(FILE_KEY), "left_anti")
        .select(*FILE_KEY, F.posexplode(fields))
    )
    return (
        headers.selectExpr(*FILE_KEY, "pos + 1L AS field_no", "col AS heading")
        .groupBy(COUNTRY_COL, "field_no", "heading")
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("min(file_name) AS first_file"),
            F.expr("max(file_name) AS last_file"),
        )
    )
