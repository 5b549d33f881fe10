"""Convert mixed-format downloads to delimited text. Formats are detected by content, as extensions are unreliable."""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comarca.functions.delimited import is_well_quoted
from comarca.operators.cleaning import union_by_name
from comarca.operators.distribution import lookup_join, repartition_small_input
from comarca.runtime import checkpoint
from comarca.sources import records, xls, xlsx
from comarca.sources.csv_files import (
    decoded,
    decode_uri_path,
    read_byte_lines,
    with_file_key_columns,
)
from comarca.sources.datasets import COUNTRY_COL, FILE_KEY
from comarca.sources.filesystem import list_files
from comarca.sources.records import SIGNATURES, RecordReader

DOWNLOAD_KEY = (COUNTRY_COL, "download")
# Spark automatically decompresses files with these extensions, and fails if the content does not match.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_MAX_BINARY_LENGTH_SETTING = "spark.sql.sources.binaryFile.maxLength"
_RECORDS_SCHEMA = """
    country_id long, download string, file_format string, line_no long, line_text string, fields int, problem string"""


class Downloads(NamedTuple):
    """A `catalog` of every download, and the `records` of the readable ones as `line_no` and `line_text`.

    The catalog has the `download` name, its `file_format`, its target `file_name`, and a `problem` if it cannot be
    ingested: 'not_fetched', 'empty', 'unsupported', 'damaged', 'broken_quote', 'too_large', or 'name_taken' for a
    readable file whose target name collides with another's.
    """

    catalog: DataFrame
    records: DataFrame

    @property
    def lines(self) -> DataFrame:
        """The records to ingest, keyed by their target `file_name`."""
        file_names_df = self.catalog.where("problem IS NULL").select(
            *DOWNLOAD_KEY, "file_name"
        )
        return lookup_join(self.records, file_names_df, DOWNLOAD_KEY).select(
            *FILE_KEY, "line_no", "line_text"
        )


def detect_format(content: Column | str) -> Column:
    """Detect the file format from the magic bytes in SIGNATURES, defaulting to 'text'. Needs only the leading bytes."""
    matches = (
        F.when(F.substring(content, 1, len(signature)) == F.lit(signature), name)
        for name, signature in SIGNATURES.items()
    )
    return F.coalesce(*matches, F.lit("text"))


def parse_downloads(files_df: DataFrame, reader: RecordReader) -> Downloads:
    """Parse rows of `country_id`, `file_name` and `content` as workbooks (first sheet only), plain text or gzip text."""
    status_df, records_df = _open(files_df, reader)
    return Downloads(checkpoint(_build_catalog(status_df)), records_df)


def read_downloads(
    spark: SparkSession, input_dir: str, reader: RecordReader
) -> Downloads:
    """Read all files in `input_dir`/country_id=N/ and parse them as `parse_downloads` does.

    Plain text with one record per line is split across tasks. Other files are not splittable, so each is read by a
    single task, or reported as 'too_large' if it exceeds Spark's 2 GB limit for a single value.
    """
    is_uncompressed = ~F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    lines_df = read_byte_lines(
        spark, input_dir, files=is_uncompressed, line_end="\n"
    ).withColumnRenamed("file_name", "download")
    lines_df = lines_df.withColumn(
        "line_text",
        F.regexp_replace(decoded("line_bytes", reader.encoding), r"\r\z", ""),
    )
    has_valid_encoding = F.is_valid_utf8(F.col("line_bytes").cast("string")) | F.lit(
        reader.encoding.upper() != "UTF-8"
    )
    is_splittable = F.bool_and(
        has_valid_encoding & is_well_quoted("line_text", reader.separator)
    ) & F.expr("bool_or(line_text != '')")
    formats_df = lines_df.groupBy(*DOWNLOAD_KEY).agg(
        F.max(F.when(F.col("line_no") == 1, detect_format("line_bytes"))).alias(
            "file_format"
        ),
        is_splittable.alias("one_record_per_line"),
    )
    files_df = with_file_key_columns(list_files(spark, input_dir), F.col("path"))
    # The scan skips zero-byte files, but inputFiles() still lists them.
    uris_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    )
    listing_df = with_file_key_columns(uris_df, decode_uri_path("uri")).join(
        files_df.select(*FILE_KEY, "length"), list(FILE_KEY), "left"
    )
    listing_df = listing_df.selectExpr(
        COUNTRY_COL, "file_name AS download", "coalesce(length, 0) AS length"
    )
    handling_expr = f"""
        CASE WHEN file_format = 'text' AND one_record_per_line THEN 'split' WHEN length = 0 THEN 'empty'
             WHEN length > {int(spark.conf.get(_MAX_BINARY_LENGTH_SETTING))} THEN 'too_large' ELSE 'whole' END"""
    listing_df = checkpoint(
        listing_df.join(formats_df, list(DOWNLOAD_KEY), "left").withColumn(
            "handling", F.expr(handling_expr)
        )
    )

    unsplittable_df = listing_df.where("handling = 'whole'").selectExpr(
        COUNTRY_COL, "download AS file_name", "length"
    )
    # Spark pushes down the length filter, which avoids loading the content of large text files.
    candidates_df = files_df.where(
        F.col("length") <= (unsplittable_df.agg(F.max("length")).first()[0] or 0)
    )
    status_df, records_df = _open(
        lookup_join(
            candidates_df, unsplittable_df.select(*FILE_KEY), FILE_KEY, "left_semi"
        ),
        reader,
    )
    other_status_df = listing_df.where("handling != 'whole'").withColumn(
        "problem", F.expr("nullif(handling, 'split')")
    )
    split_lines_df = lookup_join(
        lines_df,
        listing_df.where("handling = 'split'").select(*DOWNLOAD_KEY),
        DOWNLOAD_KEY,
        "left_semi",
    )
    return Downloads(
        checkpoint(_build_catalog(union_by_name([status_df, other_status_df]))),
        union_by_name([records_df, split_lines_df.drop("line_bytes")]),
    )


def _read_records(files_df: DataFrame, reader: RecordReader) -> DataFrame:
    # Pickle the reader modules by value, so executors do not need this package installed.
    for module in (records, xls, xlsx):
        cloudpickle.register_pickle_by_value(module)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        downloads = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        rows = (
            (*metadata, *record)
            for *metadata, content in downloads
            for record in reader.read(content, metadata[-1])
        )
        for chunk in batched(rows, 10_000):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], arrow_schema
            )

    with_format_df = files_df.select(
        *FILE_KEY, detect_format("content").alias("file_format"), "content"
    )
    return repartition_small_input(with_format_df, *FILE_KEY).mapInArrow(
        parse_batches, _RECORDS_SCHEMA
    )


def _open(files_df: DataFrame, reader: RecordReader) -> tuple[DataFrame, DataFrame]:
    """Return each download's status (`file_format` and `problem`), and the records of the valid downloads."""
    parsed_df = checkpoint(_read_records(files_df, reader))
    problem = F.coalesce(
        F.max("problem"),
        F.when(F.count("line_no") == 0, "empty"),
        F.when(
            ~F.bool_and(is_well_quoted("line_text", reader.separator)), "broken_quote"
        ),
    )
    by_file = parsed_df.groupBy(*DOWNLOAD_KEY, "file_format")
    status_df = checkpoint(
        by_file.agg(problem.alias("problem"), F.max("fields").alias("width"))
    )
    widths_df = status_df.where("problem IS NULL").select(*DOWNLOAD_KEY, "width")
    padding = F.repeat(F.lit(reader.separator), F.expr("coalesce(width - fields, 0)"))
    records_df = lookup_join(
        parsed_df.where("line_no IS NOT NULL"), widths_df, DOWNLOAD_KEY
    )
    return status_df.drop("width"), records_df.select(
        *DOWNLOAD_KEY, "line_no", F.concat("line_text", padding).alias("line_text")
    )


def _build_catalog(status_df: DataFrame) -> DataFrame:
    """Map downloads to NAME.csv. If readable ones collide, prefer the exact name match, then the first by name."""
    with_target_df = status_df.withColumn(
        "file_name",
        F.regexp_replace("download", r"(?i)\.(xls[xm]?|csv)(\.gz)?$", ".csv"),
    )
    readable_by_target = with_target_df.where("problem IS NULL").groupBy(*FILE_KEY)
    owners_df = readable_by_target.agg(
        F.expr("min_by(download, struct(download != file_name, download)) AS owner")
    )
    problem_expr = (
        "coalesce(problem, IF(download != owner, 'name_taken', NULL)) AS problem"
    )
    return with_target_df.join(owners_df, list(FILE_KEY), "left").selectExpr(
        *DOWNLOAD_KEY, "file_format", "file_name", problem_expr
    )
