"""Read delimited text files with line numbers, and validate each line against its file's header."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from comarca.functions.delimited import count_fields, split_fields
from comarca.operators.cleaning import name_by_position, with_columns_evaluated_once
from comarca.operators.distribution import lookup_join
from comarca.sources.datasets import COUNTRY_COL, FILE_KEY

# The only rejection reason that does not invalidate the rest of the file.
TOO_MANY_FIELDS = "more fields than the header"
# Quotes are escaped by doubling them. Without the second option Spark would treat NUL as an escape character.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Reader and writer options that round-trip any text through CSV with a header, except that '' and null are conflated.
LOSSLESS_CSV_OPTIONS = {
    **QUOTE_ESCAPE_OPTIONS,
    "header": "true",
    "enforceSchema": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": "2000000",
}
# Hadoop's local file system stores a checksum next to each file and would reject manually edited files.
NO_CHECKSUM_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def decode_uri_path(uri_col: str) -> Column:
    """Percent-decode a file URI, preserving literal plus signs."""
    return F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))


def with_file_key_columns(files: DataFrame, path: Column) -> DataFrame:
    """Add the FILE_KEY columns from a path ending in country_id=N/NAME. Files with other paths are filtered out."""
    country_id = F.regexp_extract(
        path, f"/{COUNTRY_COL}=(-?[0-9]+)/[^/]*$", 1
    ).try_cast("long")
    keyed_df = files.withColumns(
        {COUNTRY_COL: country_id, "file_name": F.substring_index(path, "/", -1)}
    )
    return keyed_df.filter(F.isnotnull(COUNTRY_COL))


def scan_csv(
    spark: SparkSession,
    input_dir: str,
    column_names: Sequence[str],
    separator: str = ",",
    pattern: str = "*",
) -> DataFrame:
    """Read the plain or compressed CSV files `input_dir`/country_id=N/`pattern`, with every field as a string.

    Quoted fields may contain line breaks. The scan fails if a header differs from `column_names` or a row has the
    wrong number of fields.
    """
    schema = StructType(
        [
            *(StructField(name, StringType()) for name in column_names),
            StructField(COUNTRY_COL, LongType()),
        ]
    )
    reader = spark.read.schema(schema).options(
        **LOSSLESS_CSV_OPTIONS, sep=separator, pathGlobFilter=pattern, mode="FAILFAST"
    )
    return reader.csv(input_dir).select(COUNTRY_COL, *column_names)


def decoded(binary_col: str, encoding: str) -> Column:
    """Decode a binary column to a string. Invalid UTF-8 sequences are replaced with U+FFFD."""
    is_utf8 = encoding.upper() == "UTF-8"
    return (
        F.make_valid_utf8(F.col(binary_col).cast("string"))
        if is_utf8
        else F.decode(binary_col, encoding)
    )


def read_lines(
    spark: SparkSession, input_dir: str, pattern: str = "*", encoding: str = "UTF-8"
) -> DataFrame:
    """Read every line of the files `input_dir`/country_id=N/`pattern`, numbered from 1 within each file."""
    lines_df = read_byte_lines(spark, input_dir, pattern)
    return lines_df.select(
        *FILE_KEY, "line_no", decoded("line_bytes", encoding).alias("line_text")
    )


def read_byte_lines(
    spark: SparkSession,
    input_dir: str,
    pattern: str = "*",
    files: Column | str = "true",
    line_end: str | None = None,
) -> DataFrame:
    """Read numbered lines as `line_bytes`. `files` is an additional filter on the `_metadata` column.

    Large files are split across tasks. A first pass counts the lines in each block to compute the line number
    offsets that the second pass applies, so the text itself is never sorted or shuffled.
    """
    text_df = spark.read.text(
        input_dir, pathGlobFilter=pattern, lineSep=line_end
    ).filter(files)
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "binary(value) AS line_bytes",
    )
    cumulative_line_count = F.sum("line_count").over(
        Window.partitionBy("uri").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy("uri", "block")
        .agg(F.expr("count(*) AS line_count"), F.expr("max(serial) AS last_serial"))
        .select(
            "uri",
            "block",
            (cumulative_line_count - F.col("last_serial")).alias("offset"),
        )
    )
    offsets_df = with_file_key_columns(offsets_df, decode_uri_path("uri"))
    return lookup_join(lines_df, offsets_df, ["uri", "block"]).selectExpr(
        *FILE_KEY, "serial + offset AS line_no", "line_bytes"
    )


def count_line_fields(lines_df: DataFrame, separator: str) -> DataFrame:
    """Add each line's `field_count`, which is null if its quoting is malformed."""
    return with_columns_evaluated_once(
        lines_df, field_count=count_fields("line_text", separator)
    )


def infer_file_layouts(counted_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `first_line`, `column_count`, the `failed` flag and any `extra_aggs` for each file.

    The first three ignore empty lines, and are null for a file that has only empty lines.
    """
    non_empty_filter = "FILTER (WHERE line_text != '')"
    return counted_df.groupBy(*FILE_KEY).agg(
        F.expr(f"min(line_no) {non_empty_filter} AS first_line"),
        F.expr(f"min_by(field_count, line_no) {non_empty_filter} AS column_count"),
        F.expr(f"bool_or(field_count IS NULL) {non_empty_filter} AS failed"),
        *extra_aggs,
    )


def classify_lines_by_layout(counted_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return the non-empty lines with their file's `column_count` and a `verdict`.

    A single malformed quote marks every line of its file as 'failed'. In other files the first line is the 'header',
    and the rest are 'long', 'short' or 'ok' depending on their field count.
    """
    verdict_expr = """
        CASE WHEN failed THEN 'failed'
             WHEN line_no = first_line THEN 'header'
             WHEN field_count > column_count THEN 'long'
             WHEN field_count < column_count THEN 'short'
             ELSE 'ok' END AS verdict"""
    joined_df = lookup_join(counted_df.filter("line_text != ''"), layouts_df, FILE_KEY)
    return joined_df.selectExpr(*counted_df.columns, "column_count", verdict_expr)


def classify_lines(lines_df: DataFrame, separator: str) -> DataFrame:
    """Count the fields of each line and classify it against its file's layout."""
    counted_df = count_line_fields(lines_df, separator)
    return classify_lines_by_layout(counted_df, infer_file_layouts(counted_df))


def rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines with too many fields or malformed quoting, each with a rejection `reason`."""
    reason_expr = f"nvl2(field_count, '{TOO_MANY_FIELDS}', 'broken quote') AS reason"
    rejected_df = classified_df.filter("verdict = 'long' OR field_count IS NULL")
    return rejected_df.selectExpr(*FILE_KEY, "line_no", reason_expr, "line_text")


def get_nth_line_per_file(lines_df: DataFrame, n: int) -> DataFrame:
    """Return the `n`th non-empty line of each file, counting from 1.

    Filtering on the row number lets each task shuffle only its first few lines of each file.
    """
    row_number = F.row_number().over(Window.partitionBy(*FILE_KEY).orderBy("line_no"))
    return (
        lines_df.filter("line_text != ''")
        .withColumn("_place", row_number)
        .filter(f"_place = {n}")
        .drop("_place")
    )


class ParseResult(NamedTuple):
    """The parsed rows and rejected lines of a permissive read."""

    rows: DataFrame
    rejected: DataFrame | None = None


def parse_table(
    lines_df: DataFrame,
    column_names: Sequence[str],
    separator: str = ",",
    skip_lines: int = 1,
    null_tokens: Sequence[str] = ("",),
) -> ParseResult:
    """Parse numbered lines into string columns named by position, skipping each file's first `skip_lines` lines.

    Lines with too few fields are padded with nulls, and lines with too many are rejected. A whole file is rejected
    if its first line does not have one field per column name, since its columns cannot be identified.
    """
    classified_df = classify_lines(lines_df, separator)
    has_expected_columns = F.col("column_count") == len(column_names)
    valid_df = classified_df.filter(
        has_expected_columns & F.col("verdict").isin("header", "short", "ok")
    )
    if skip_lines:
        last_skipped_df = get_nth_line_per_file(lines_df, skip_lines).selectExpr(
            *FILE_KEY, "line_no AS last_skipped"
        )
        valid_df = lookup_join(valid_df, last_skipped_df, FILE_KEY).filter(
            "line_no > last_skipped"
        )
    valid_df = with_columns_evaluated_once(
        valid_df, fields=split_fields("line_text", separator)
    )
    invalid_headers_df = classified_df.filter("verdict = 'header'").filter(
        ~has_expected_columns
    )
    reason_expr = f"'file does not have {len(column_names)} columns' AS reason"
    return ParseResult(
        valid_df.select(
            *FILE_KEY, "line_no", *name_by_position("fields", column_names, null_tokens)
        ),
        rejected_lines(classified_df).unionByName(
            invalid_headers_df.selectExpr(
                *FILE_KEY, "line_no", reason_expr, "line_text"
            )
        ),
    )
