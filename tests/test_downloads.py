"""Test download ingestion for every file format, using synthetic workbooks and corrupt files."""

import csv
import gzip
import io
import struct
from contextlib import suppress

import pytest

from comarca.plans import landing
from comarca.queries import ingest
from comarca.sources.datasets import SCHEMAS, read_dataset
from comarca.sources.downloads import parse_downloads, read_downloads
from comarca.sources.records import RecordReader
from tests.samples import DOWNLOADS, raw_geography, source_lines, workbook, write_files
from tests.support import (
    get_data_dir,
    make_df,
    collect_sorted_rows,
    settings,
    write_datasets,
)
from tests.test_landing import landed_text

READER = RecordReader(";")
FIRST_SHEET_XML = """
    <row r="1"><c r="A1" t="inlineStr"><is><t>Title</t></is></c></row>
    <row r="2"><c t="s"><v>0</v></c><c t="str"><f>A1</f><v>007</v></c><c t="b"><v>1</v></c><c r="Z2" s="1"/></row>
    <row r="5"><c r="A5"><v>1.5E3</v></c><c t="e"><v>#N/A</v></c><c r="C5"><v>12.300000000000001</v></c></row>
    <row><c r="B6" t="s"><v>1</v></c></row>"""
SHARED_STRINGS = [
    "<t>nan</t>",
    "<r><t>Mill; </t></r><r><t>The\nOld</t></r><rPh><t>sound</t></rPh>",
]
XLSX_WORKBOOK = workbook(
    [FIRST_SHEET_XML, "<row><c><v>7</v></c></row>"], SHARED_STRINGS
)


def build_biff_record(record_type, data=b""):
    return struct.pack("<HH", record_type, len(data)) + data


def cell(record_type, row, column, struct_format, *values):
    return build_biff_record(
        record_type, struct.pack(f"<HH2x{struct_format}", row, column, *values)
    )


def build_xls_workbook(small):
    """Build an XLS compound file with its workbook stream in mini sectors if `small`, otherwise in regular sectors."""
    first_string = struct.pack("<HB", 3, 0) + b"007"
    second_string = struct.pack("<HBH", 4, 8, 1) + "Rí".encode("latin-1")
    sst_records = build_biff_record(
        0xFC, struct.pack("<II", 2, 2) + first_string + second_string
    ) + build_biff_record(0x3C, b"\1o\0\xac\x20\0\0\0\0")
    cells = [
        cell(0xFD, 0, 0, "I", 0),
        cell(0xFD, 0, 2, "I", 1),
        cell(0xBD, 2, 0, "i2xi2xIH", -28 << 2 | 2, 1250 << 2 | 3, 0x3FF80000, 2),
        build_biff_record(0x809)
        + cell(0x203, 9, 9, "d", 9.0)
        + build_biff_record(0x0A),
        cell(0x203, 3, 0, "d", 1e22),
        cell(0x205, 3, 1, "BB", 7, 1),
        cell(0x06, 3, 2, "6xH8x", 0xFFFF)
        + build_biff_record(0x207, struct.pack("<HB", 1, 0) + b";"),
        cell(0x205, 4, 0, "BB", 0, 0),
    ]
    workbook_globals = (
        build_biff_record(0x809)
        + build_biff_record(0x85, struct.pack("<I", 16 + len(sst_records)))
        + sst_records
        + build_biff_record(0x0A)
    )
    stream = (
        workbook_globals
        + build_biff_record(0x809)
        + b"".join(cells)
        + build_biff_record(0x0A)
    ).ljust(512 if small else 4096, b"\0")

    def pack_allocation_table(next_sectors):
        return struct.pack(f"<{len(next_sectors)}i", *next_sectors).ljust(512, b"\xff")

    def pack_directory_entry(name, start_sector):
        return struct.pack(
            "<64sH50xII4x",
            name.encode("utf-16-le"),
            2 * len(name) + 2,
            start_sector,
            len(stream),
        )

    header = struct.pack(
        "<4s26xH12x9i", b"\xd0\xcf\x11\xe0", 9, 1, 1, 0, 4096, 2, 1, -2, 0, 0
    ).ljust(512, b"\xff")
    fat_sector = pack_allocation_table(
        [-3, -2, -2, *range(4, 3 + len(stream) // 512), -2]
    )
    directory = (
        pack_directory_entry("Root Entry", 3)
        + pack_directory_entry("Workbook", 0 if small else 3)
    ).ljust(512, b"\0")
    return (
        header
        + fat_sector
        + directory
        + pack_allocation_table([*range(1, 8), -2])
        + stream
    )


FILES = {
    "book.XLSX": XLSX_WORKBOOK,
    "misnamed.csv": build_xls_workbook(small=True),
    "text.csv": b"A;B\r\n1;a\rb",
    "text.xlsx": workbook(["<row><c><v>9</v></c></row>"]),
    "packed.csv.gz": gzip.compress(b'\xef\xbb\xbfA;"B\r\n')
    + gzip.compress(b'C"\r\n\r\n1;2"\n'),
    "plain.csv.gz": b"A\n1",
    "breaks.csv": b'A\n"1\n""\n2"\n',
    "cut.xlsx": XLSX_WORKBOOK[:200],
    "cut.xls": build_xls_workbook(small=False)[:-600],
    "cut.csv.gz": gzip.compress(b"A\n1")[:-3],
    "cut.csv": b'A\n"1\n2',
    "latin.csv": "Río".encode("latin-1"),
    "empty.xlsx": workbook([""]),
    "empty.csv": b"",
    "notice.csv": b"%PDF-1.4",
}


@pytest.mark.parametrize("small", [True, False])
def test_reads_every_xls_cell_type(small):
    *records, end_marker = READER.read(build_xls_workbook(small), "xls")
    assert [row[:2] for row in records] == [
        (1, "007;;Río€"),
        (3, "-28;12.5;1.5"),
        (4, f'{10**22};;";"'),
        (5, "FALSE"),
    ]
    assert end_marker == (None,) * 4


@pytest.mark.parametrize("source", ["table", "folder"])
def test_every_format_is_landed_or_reported_regardless_of_extension(
    spark, lake, tmp_path, source
):
    if source == "folder":
        downloads = read_downloads(
            spark, write_files(tmp_path / "in", 1, FILES), READER
        )
    else:
        downloads = parse_downloads(
            make_df(
                spark, SCHEMAS["downloads"], [(1, *file) for file in FILES.items()]
            ),
            READER,
        )
    assert collect_sorted_rows(
        landing.land_downloads(downloads, lake), "download", "file_name", "status"
    ) == [
        ("book.XLSX", "book.csv", "landed"),
        ("breaks.csv", "breaks.csv", "landed"),
        ("cut.csv", "cut.csv", "broken_quote"),
        ("cut.csv.gz", "cut.csv", "damaged"),
        ("cut.xls", "cut.csv", "damaged"),
        ("cut.xlsx", "cut.csv", "damaged"),
        ("empty.csv", "empty.csv", "empty"),
        ("empty.xlsx", "empty.csv", "empty"),
        ("latin.csv", "latin.csv", "damaged"),
        ("misnamed.csv", "misnamed.csv", "landed"),
        ("notice.csv", "notice.csv", "unsupported"),
        ("packed.csv.gz", "packed.csv", "landed"),
        ("plain.csv.gz", "plain.csv", "landed"),
        ("text.csv", "text.csv", "landed"),
        ("text.xlsx", "text.csv", "name_taken"),
    ]
    assert (
        landed_text(lake, 1, "book.csv")
        == '1,Title,,\n2,nan,007,TRUE\n5,1500,,12.3\n6,,"Mill; The\nOld",\n'
    )
    assert landed_text(lake, 1, "packed.csv") == '1,A,"B\r\nC"\n2,1,"2"""\n'
    assert landed_text(lake, 1, "breaks.csv") == '1,A\n2,"1\n""\n2"\n'
    assert landed_text(lake, 1, "text.csv") == '1,A,B\n2,1,"a\rb"\n'
    assert spark.read.parquet(lake.path("reports/unusable_downloads")).count() == 9


def test_oversized_workbook_is_reported_and_previous_version_is_kept(
    spark, lake, tmp_path
):
    landing.land(source_lines(spark, {1: {"book.csv": "A\nearlier"}}), lake)
    downloads_dir = write_files(
        tmp_path / "in",
        1,
        {"book.xlsx": XLSX_WORKBOOK, "long.csv": "A\n" + "1\n" * 500},
    )
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        report_df = landing.land_downloads(
            read_downloads(spark, downloads_dir, READER), lake
        )
    expected = [
        ("book.xlsx", "xlsx", "too_large", None),
        ("long.csv", "text", "landed", 500),
    ]
    assert (
        collect_sorted_rows(
            report_df, "download", "file_format", "status", "landed_rows"
        )
        == expected
    )
    assert landed_text(lake, 1, "book.csv") == "1,A\n2,earlier\n"


def test_generated_text_downloads_match_stdlib_csv_reader(spark):
    data_dir, expected = get_data_dir("sf0.01"), []
    for country, name, content in (
        read_dataset(spark, data_dir, "downloads").dropna().collect()
    ):
        if not content.startswith((b"PK", b"\xd0\xcf", b"%PDF")):
            with suppress(EOFError, UnicodeDecodeError, csv.Error):
                text = (
                    gzip.decompress(content)
                    if content.startswith(b"\x1f\x8b")
                    else content
                ).decode("utf-8-sig")
                records = list(
                    filter(
                        None,
                        csv.reader(
                            io.StringIO(text, newline=""), delimiter=";", strict=True
                        ),
                    )
                )
                for record_no, fields in enumerate(records, 1):
                    padded_fields = (
                        fields + [""] * num_missing
                        if (num_missing := len(records[0]) - len(fields)) >= 0
                        else []
                    )
                    expected.append(
                        (country, name, record_no, len(fields), padded_fields)
                    )
    actual = collect_sorted_rows(
        ingest.read_text_downloads(spark, data_dir).drop("verdict")
    )
    assert [(*row[:4], next(csv.reader([row[4] or ""]))) for row in actual] == sorted(
        expected
    )


def test_every_generated_workbook_is_read_or_reported(spark, lake):
    data_dir = get_data_dir("sf0.01")
    parsed_files = set(
        collect_sorted_rows(
            ingest.read_workbook_rows(spark, data_dir, lake.root),
            "country_id",
            "download",
        )
    )
    reported_files = set(
        collect_sorted_rows(
            spark.read.parquet(lake.path("reports/unusable_downloads")),
            "country_id",
            "download",
        )
    )
    workbooks_df = read_dataset(spark, data_dir, "downloads").filter(
        "hex(substr(content, 1, 2)) IN ('504B', 'D0CF')"
    )
    assert sorted([*parsed_files, *reported_files]) == collect_sorted_rows(
        workbooks_df, "country_id", "file_name"
    )
    assert len(parsed_files) > 3 * len(reported_files)


def test_restaging_uses_latest_valid_version_of_each_file(spark, lake, tmp_path):
    next_year_csv = 'Title;;;;;;\nA;B;C;D;E;F;G\n1;North;2;"Mill\nEnd";100;50;50\n'
    downloads = [
        (1, "pobmun2010.csv.gz", gzip.compress(next_year_csv.encode())),
        (1, "pobmun2009.xlsx", XLSX_WORKBOOK[:200]),
        (
            1,
            "death_causes_province.csv",
            b"A;B;C;D;E\n007  Fever;Total;01 North;2009;5",
        ),
        (2, "pobmun2009.csv", next_year_csv.replace("100", "x").encode()),
        (3, "pobmun2009.csv", None),
    ]
    lines_df = source_lines(spark, {1: DOWNLOADS, 2: DOWNLOADS})
    geography_df = raw_geography(spark, 1, 2)
    tables = {
        "source_lines": collect_sorted_rows(lines_df),
        "raw_geography": collect_sorted_rows(geography_df),
        "downloads": downloads,
    }
    actual = collect_sorted_rows(
        ingest.restage_landed_files(
            spark, write_datasets(tmp_path / "data", tables), lake.root
        )
    )
    assert actual[:4] == [
        (1, "deaths", "staged", 1, 1, 5),
        (1, "geography", "staged", 2, 0, 3),
        (1, "population", "staged", 3, 1, 2576),
        (1, "sector", "staged", 1, 0, 2),
    ]
    assert [(row[0], *row[2:]) for row in actual[4:]] == [
        (i // 4, "stopped", None, None, None) for i in range(8, 16)
    ]
