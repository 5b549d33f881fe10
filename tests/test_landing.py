"""Tests for reading files from disk and writing them to the landing layer. The malformed files are synthetic."""

from itertools import product
from pathlib import Path

import pytest

from comarca.plans import landing, staging
from comarca.sources.csv_files import parse_table, read_lines
from comarca.sources.datasets import SCHEMAS
from tests.samples import source_lines, write_files
from tests.support import make_df, collect_sorted_rows, settings

MALFORMED_CSV = (
    'A;B;C\n1;x;2.460\n2;y;7;extra\n\n3;z\n4;"p;q";NA\n5; a,b;"say ""no"""\n'
)


def landed_text(lake, country, file_name):
    part_files = Path(
        lake.path("landed"), f"country_id={country}", f"file_name={file_name}"
    ).glob("part-*")
    return "".join(part_file.read_bytes().decode() for part_file in part_files)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} {line_no}" * (line_no % 3) for line_no in range(1, 301)]
        for name in ("a+b %41.csv", "c.csv")
    }
    files = {name: "\r\n".join(lines) + "\n" for name, lines in lines_by_file.items()}
    input_dir = write_files(tmp_path, 4, files | {"other.txt": "not read"})
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = collect_sorted_rows(read_lines(spark, input_dir, "*.csv"))
    assert actual == [
        (4, name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_read_lines_handles_latin1_and_utf8_bom(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        1,
        {"old.csv": "Río".encode("latin-1"), "new.csv": "Río".encode("utf-8-sig")},
    )
    assert collect_sorted_rows(
        read_lines(spark, input_dir, "old.csv", "ISO-8859-1"), "line_text"
    ) == [("Río",)]
    assert collect_sorted_rows(
        read_lines(spark, input_dir, "new.csv"), "line_text"
    ) == [("Río",)]


def test_parse_table_pads_short_lines_and_rejects_malformed_lines(spark):
    lines_df = source_lines(
        spark,
        {
            1: {
                "a.csv": MALFORMED_CSV,
                "narrow.csv": "A;B\n1;2",
                "cut.csv": 'A;B;C\n1;2;3\n1;"2',
            }
        },
    )
    parsed_df, rejected_df = parse_table(
        lines_df, ["a", "b", "c"], ";", null_tokens=["", "NA"]
    )
    assert collect_sorted_rows(parsed_df, "b", "c") == [
        (" a,b", 'say "no"'),
        ("p;q", None),
        ("x", "2.460"),
        ("z", None),
    ]
    assert collect_sorted_rows(rejected_df, "file_name", "line_no", "reason") == [
        ("a.csv", 3, "more fields than the header"),
        ("cut.csv", 3, "broken quote"),
        ("narrow.csv", 1, "file does not have 3 columns"),
    ]


def test_landing_preserves_text_and_order_and_overwrites_only_with_valid_files(
    spark, lake
):
    landing.land(
        source_lines(
            spark,
            {1: {"a.csv": MALFORMED_CSV, "b.csv": "A\nold"}, 2: {"a.csv": "A\nkept"}},
        ),
        lake,
    )
    first_version = landed_text(lake, 1, "a.csv")
    assert (
        first_version
        == '1,A,B,C\n2,1,x,2.460\n5,3,z,\n6,4,p;q,NA\n7,5," a,b","say ""no"""\n'
    )
    assert collect_sorted_rows(
        landing.get_quarantine_table(lake).read(), "line_no", "line_text"
    ) == [(3, "2;y;7;extra")]

    report_df = landing.land(
        source_lines(spark, {1: {"a.csv": 'A\n"cut', "b.csv": "A\nnew"}}), lake
    )
    assert collect_sorted_rows(report_df, "file_name", "status") == [
        ("a.csv", "failed"),
        ("b.csv", "landed"),
    ]
    assert [
        landed_text(lake, *file_key)
        for file_key in [(1, "a.csv"), (1, "b.csv"), (2, "a.csv")]
    ] == [
        first_version,
        "1,A\n2,new\n",
        "1,A\n2,kept\n",
    ]
    assert collect_sorted_rows(
        landing.get_quarantine_table(lake).read(), "line_text"
    ) == [('"cut',)]


@pytest.fixture
def shuffled_files(monkeypatch):
    """Record the names of the files whose lines are shuffled during the landing write."""
    file_names = set()
    original_cluster_by = landing.cluster_by

    def spy_cluster_by(df, *keys):
        file_names.update(row.file_name for row in df.collect())
        return original_cluster_by(df, *keys)

    monkeypatch.setattr(landing, "cluster_by", spy_cluster_by)
    monkeypatch.setattr("comarca.sources.tables.cluster_by", spy_cluster_by)
    return file_names


def test_only_fragmented_files_are_shuffled(spark, lake, shuffled_files, monkeypatch):
    monkeypatch.setattr(landing, "LINES_PER_PIECE", 100)
    monkeypatch.setattr(landing, "MIN_LINES_PER_PART", 50)
    file_name_expr = "CASE WHEN id % 20 = 19 THEN 'scattered.csv' WHEN id < 10 THEN 'whole.csv' ELSE 'large.csv' END AS file_name"
    lines_df = spark.range(0, 300, 1, 1).selectExpr(
        "1L country_id", file_name_expr, "300 - id line_no", "id || ';x' line_text"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        landing.land(lines_df, lake)
    assert shuffled_files == {"scattered.csv"}
    for file_name, row_ids in {
        "whole.csv": range(10),
        "scattered.csv": range(19, 300, 20),
    }.items():
        assert landed_text(lake, 1, file_name) == "".join(
            f"{300 - row_id},{row_id},x\n" for row_id in reversed(row_ids)
        )
    assert (
        len(list(Path(lake.path("landed")).glob("*/file_name=large.csv/part-*"))) == 3
    )
    assert landing.get_landed_table(lake).read().distinct().count() == 300


def test_landing_duplicate_null_and_empty_lines_is_independent_of_partitioning(
    spark, lake
):
    rows = [(1, "a.csv", 1, "A;B"), (1, "a.csv", 3, "1")] * 2
    rows += [
        (1, "a.csv", 2, None),
        (1, "empty.csv", 1, ""),
        (1, None, 1, "A"),
        (None, "a.csv", 1, "A"),
    ]
    lines_df = make_df(spark, SCHEMAS["source_lines"], rows)
    failed = ("failed", None, None, None, None)
    for num_partitions in (1, 4):
        assert collect_sorted_rows(
            landing.land(lines_df.repartition(num_partitions), lake),
            *landing.REPORT_COLUMNS,
        ) == [
            (None, "a.csv", *failed),
            (1, None, *failed),
            (1, "a.csv", "landed", 2, 2, 0, 2),
            (1, "empty.csv", *failed),
        ]
        assert landed_text(lake, 1, "a.csv") == "1,A,B\n1,A,B\n3,1,\n3,1,\n"
    assert collect_sorted_rows(landing.land(lines_df.limit(0), lake)) == []


def generate_edge_case_strings(alphabet):
    return [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]


def test_special_characters_round_trip_through_landed_file(spark, lake):
    values = generate_edge_case_strings('a ,;"\\#\t\r\n\0\N{BYTE ORDER MARK}')
    lines = [
        ";".join(['"' + value.replace('"', '""') + '"'] * 4)
        for value in ["heading", *values]
    ]
    rows = [
        (1, landing.FILE_PATTERNS["sector"], *numbered_line)
        for numbered_line in enumerate(lines)
    ]
    report_df = landing.land(make_df(spark, SCHEMAS["source_lines"], rows), lake)
    assert [
        row[3:]
        for row in collect_sorted_rows(landing.read_landed(lake, report_df, "sector"))
    ] == [(value,) * 4 for value in values]


def test_special_characters_round_trip_through_csv_export_and_import(spark, lake):
    values = [None, *generate_edge_case_strings('a ,"\\#\r\n\0\N{BYTE ORDER MARK}')]
    df = make_df(
        spark,
        "place long, a string, b string",
        [(i, value, value) for i, value in enumerate(values)],
    )
    staging.export_csv(lake, "texts", df)
    assert collect_sorted_rows(
        staging.import_csv(lake, "texts", df.schema)
    ) == collect_sorted_rows(df)
