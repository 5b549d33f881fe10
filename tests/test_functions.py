"""Tests for column expressions on hand-picked values. The malformed inputs are synthetic."""

import csv
import itertools

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from comarca.functions import codes, delimited, numbers, text
from tests.support import evaluate_expression, make_df, collect_sorted_rows


def as_struct_fn(split_fn):
    return lambda value: F.struct(*split_fn(value))


TEXT_CASES = {
    "strip": (
        text.strip,
        {
            "\ta b\xa0": "a b",
            text.WHITESPACE_CHARS: "",
            "é\n": "é",
            "\x1fa": "\x1fa",
            "": "",
            None: None,
        },
    ),
    "strip_or_empty": (text.strip_or_empty, {" a ": "a", None: ""}),
    "remove_punctuation": (text.remove_punctuation, {"a, (b) ": "a b ", None: None}),
    "is_label": (
        lambda value: text.is_label(value, ["a.b c"]),
        {" A.B C\xa0": True, "axb c": False, None: None},
    ),
    "utf16_length": (
        text.utf16_length,
        {"é": 1, "\N{MUSICAL SYMBOL G CLEF}a": 3, "": 0},
    ),
    "parse_count": (
        numbers.parse_count,
        {
            "2.467": 2467,
            "1 234": 1234,
            "28.0": 280,
            "- 5": -5,
            "9" * 18: 10**18 - 1,
            "1" * 19: None,
            "nan": None,
        },
    ),
    "is_unreadable_count": (
        numbers.is_unreadable_count,
        {
            "..": False,
            " No ne": False,
            None: False,
            "7": False,
            "12,5": True,
            "1e3": True,
            "-": True,
            "NaN": True,
        },
    ),
    "require_count": (numbers.require_count, {"1.000": 1000, "nan": None, None: None}),
    "parse_measure": (
        numbers.parse_measure,
        {
            " 1.234\t": 1234,
            "12.5": 125,
            "12,5": None,
            "1 2": None,
            "..": None,
            "1d": None,
            "1" * 16: None,
        },
    ),
    "parse_decimal_comma": (
        numbers.parse_decimal_comma,
        {
            "12,5": 12.5,
            "-1.234,5": -1234.5,
            "12.5": 125.0,
            "1,": None,
            ",5": None,
            "1,2,3": None,
        },
    ),
    "coerce_integer": (
        numbers.coerce_integer,
        {"04": 4, " -12.00": -12, "12.5": None, "12.": None, "x": None},
    ),
    "coerce_double": (
        numbers.coerce_double,
        {" 12.5": 12.5, "1e3": 1000.0, "nan": None, "1d": None, "1e999": None},
    ),
    "digits_of": (codes.digits_of, {"P-07": 7, "00": 0, "x": None}),
    "split_code_name": (
        as_struct_fn(codes.split_code_name),
        {
            "7–Isles": ("07", "Isles"),
            "28": ("02", "8"),
            "280 North": ("28", "0 North"),
            "North": (None, None),
        },
    ),
    "split_cause": (
        as_struct_fn(codes.split_cause),
        {"007  A  b": ("007", "A  b"), "099 One": ("099 One", None)},
    ),
    "split_quarter": (
        as_struct_fn(codes.split_quarter),
        {" 2020T3": (2020, 3), "2020T5": (None, None), "2020t3": (None, None)},
    ),
    "year_in_file_name": (
        codes.year_in_file_name,
        {
            "a2012_rev2.csv": 2012,
            "a.csv2015.bak": 2015,
            "a.csv2": None,
            "a2012": None,
            f"a{'9' * 30}.csv": None,
        },
    ),
    "matches_glob": (
        lambda value: codes.matches_glob(value, "a_?*.csv*"),
        {"a_1.csv.bak": True, "ab1.csv": False, "A_1.csv": False, "a_.csv": False},
    ),
}
NUMBER_CASES = {
    "deflate_code": (
        codes.deflate_code,
        {280: 28, 100: 10, 10: 1, 28: 28, 0: 0, -20: -20},
    ),
    "normalize_code": (
        codes.normalize_code,
        {4: "04", 10: "10", 285: "28", -7: "07", 1234: "123", None: None},
    ),
    "floor_divide": (
        lambda value: numbers.floor_divide(value, 10),
        {15: 1, -15: -2, 10**18 - 1: 10**17 - 1},
    ),
}


@pytest.mark.parametrize("name", [*TEXT_CASES, *NUMBER_CASES])
def test_expression(spark, name):
    expression, cases = (TEXT_CASES | NUMBER_CASES)[name]
    results = evaluate_expression(
        spark, expression, cases, "string" if name in TEXT_CASES else "long"
    )
    assert dict(zip(cases, results)) == cases


def test_round_to_integer_rounds_half_to_even(spark):
    assert evaluate_expression(
        spark, numbers.round_to_integer, [1.5, 2.5, 3.5, -2.5, None], "double"
    ) == [2, 2, 4, -2, None]


def test_require_count_raises_on_unparseable_text(spark):
    with pytest.raises(PySparkException, match="Not a count: abc"):
        evaluate_expression(spark, numbers.require_count, ["abc"])


def test_are_plain_counts_rejects_embedded_separator(spark):
    df = make_df(spark, "a string, b string", [("1;2", None), ("1.000", None)])
    assert collect_sorted_rows(df, "a", numbers.are_plain_counts("a", "b")) == [
        ("1.000", True),
        ("1;2", False),
    ]


def test_composite_code_is_never_truncated(spark):
    df = make_df(spark, "a long, b long", [(-1, 1), (7, 12), (7, 1000)])
    assert collect_sorted_rows(df, "b", codes.composite_code(a=2, b=3)) == [
        (1, None),
        (12, "07012"),
        (1000, None),
    ]


def strict_csv_fields(line):
    try:
        return next(csv.reader([line], delimiter=";", strict=True))
    except csv.Error:
        return None


def test_split_fields_matches_strict_csv_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a;"', repeat=length)
    ]
    functions = (
        delimited.split_fields,
        delimited.count_fields,
        delimited.count_empty_fields,
    )
    actual = evaluate_expression(
        spark,
        lambda line: F.struct(*(function(line, ";") for function in functions)),
        lines,
    )
    for fields, result in zip(map(strict_csv_fields, lines), actual, strict=True):
        assert (
            result == (fields, len(fields), fields.count(""))
            if fields
            else result[:2] == (None, None)
        )


@pytest.mark.parametrize("separator", [",", "|", "\t"])
def test_join_and_split_fields_round_trip(spark, separator):
    rows = [
        list(values)
        for values in itertools.product(["", " a ", '"', f'x{separator}""'], repeat=2)
    ]

    def round_trip(fields):
        return delimited.split_fields(
            delimited.join_fields(fields, separator), separator
        )

    assert evaluate_expression(spark, round_trip, rows, "array<string>") == rows


def test_split_fields_handles_very_long_quoted_line(spark):
    line = '"' + 'a""' * 50_000 + '"' + ";b" * 50_000
    assert evaluate_expression(
        spark, lambda value: delimited.split_fields(value, ";"), [line]
    ) == [['a"' * 50_000, *"b" * 50_000]]
