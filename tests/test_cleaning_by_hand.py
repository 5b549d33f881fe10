"""Test the cleaning and audit queries on synthetic files against hand-computed results."""

import csv

import pytest

from comarca.plans import star
from comarca.queries import checks, ingest, profiles, steps, transform
from tests.support import collect_sorted_rows, write_datasets

GEOGRAPHY = '1,"Uplands, The",1,North\n1,"Uplands, The",2,East (Río)\n2,Coast,10,West\n2,Coast,28,South/Sur'
POPULATION = {
    "pobmun2008.csv": """1.0,North,1,First,10,5,5
1.0,North,2,"Mill, The (Old)",2.467,1.234,1.233
10.0,West,2,Ford,3.001.002,1.500.501,1.500.501
10.0,West,3,Gap,40,,21
,West,4,Lost,9,4,5""",
    "pobmun2009.csv": """1.0,North,1.0,First,12,6,6
1.0,North,2.0,New Mill,100,60,40
1.0,North,2.0,New Mill,90,30,60""",
    "notes.csv": '10,West,1,Draft,"12,5",1e3,..',
}
SECTOR = """Total Nacional,Farm,2020T1,999
,Farm,2020T1,999
01 North,Farm,2020T1,1
01 North,Farm,2020T2,2
01 North,Farm,2020T3,..
2 - East,Farm,2020T1,2
2 - East,Mill,2020T1,3
2 - East,Mill,2020T2,"12,5"
10: West,Farm,2020T1,10.0
10: West,Farm,2021T1,
10: West,Farm,2021T5,
28–South,Farm,2020T1,"""
DEATHS = """001-102  All causes,Total,Nacional,2020,9.999
001-102  All causes,Total,Extranjero,2020,5
001-102  All causes,Total,01 North,2020,1.234
001-102  All causes,Total,01 North,2021,
007  Cause  seven,Mujeres,10: West,2020,3
099 One space,Hombres,10: West,2020,..
099 One space,Hombres,,2020,1"""
SOURCE_FILES = {
    "pobmun2008.csv": ["Title;;;;;;", "A;B;C;D;E;F;G", "1;North;2;Mill;2.460;;7"],
    "pobmun2009.csv": ["Title;;;;;;;", "A;B;C;D;E;F;G;H", "1;North;2;Mill;9;4;5;x"],
}


def landed(csv_text, *file_name):
    rows = enumerate(csv.reader(csv_text.splitlines()), 1)
    return [
        (1, *file_name, line_no, *(value or None for value in values))
        for line_no, values in rows
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    datasets = {
        "raw_geography": landed(GEOGRAPHY),
        "raw_population": [
            row for name, text in POPULATION.items() for row in landed(text, name)
        ],
        "raw_sector": landed(SECTOR),
        "raw_deaths": landed(DEATHS),
        "source_lines": [
            (1, name, *line)
            for name, lines in SOURCE_FILES.items()
            for line in enumerate(lines, 1)
        ],
    }
    return write_datasets(tmp_path_factory.mktemp("by_hand"), datasets)


# Expected rows for each query, excluding the country_id column.
EXPECTED = {
    transform.clean_geography: [
        (1, 1, "Uplands The", "01", "North"),
        (2, 1, "Uplands The", "02", "East Río"),
        (3, 2, "Coast", "10", "West"),
        (4, 2, "Coast", "28", "South/Sur"),
    ],
    transform.clean_population: [
        ("pobmun2008.csv", 2, "01", "North", 2, "Mill The Old", 2467, 1234, 1233, 2008),
        ("pobmun2008.csv", 3, "10", "West", 2, "Ford", 3001002, 1500501, 1500501, 2008),
        ("pobmun2009.csv", 2, "01", "North", 2, "New Mill", 100, 60, 40, 2009),
        ("pobmun2009.csv", 3, "01", "North", 2, "New Mill", 90, 30, 60, 2009),
    ],
    # The imputed values 1.5 and 2.5 both round to 2. South gets 312 / 9, the mean after imputing the other provinces.
    transform.clean_sector: [
        ("01", "North", "Farm", 2020, 5 / 3),
        ("02", "East", "Farm", 2020, 2),
        ("02", "East", "Mill", 2020, 2.5),
        ("10", "West", "Farm", 2020, 100),
        ("10", "West", "Farm", 2021, 100),
        ("28", "South", "Farm", 2020, 35),
    ],
    transform.clean_deaths: [
        (3, "Total", 2020, 1234, "01", "North", "001-102", "All causes"),
        (4, "Total", 2021, 1234, "01", "North", "001-102", "All causes"),
        (5, "Mujeres", 2020, 3, "10", "West", "007", "Cause  seven"),
        (6, "Hombres", 2020, 824, "10", "West", "099 One space", None),
    ],
    profiles.impute_deaths_trace: [
        (3, 1234, "observed", 1234, 1234),
        (4, None, "group", 1234, 1234),
        (5, 3, "observed", 3, 3),
        (6, None, "country", 2471 / 3, 824),
    ],
    profiles.population_file_profile: [
        ("pobmun2008.csv", 2008, 5, 1, 0, 0, 1, 0, 2),
        ("pobmun2009.csv", 2009, 3, 0, 0, 0, 0, 0, 1),
    ],
    profiles.population_drop_audit: [(1, 6, 1, 0, 5), (2, 5, 0, 0, 5), (3, 5, 1, 0, 4)],
    checks.reconcile_national_deaths: [
        ("001-102  All causes", "Total", "2020", 9999, 2, 0, 1239, 8760)
    ],
    checks.unreadable_population_numbers: [
        ("notes.csv", 1, "hombres", "1e3"),
        ("notes.csv", 1, "pob", "12,5"),
    ],
    checks.province_code_repair_audit: [
        ("1.0", "01", 5, True, "North", 0),
        ("10", "01", 1, True, "North", 1),
        ("10.0", "10", 2, True, "West", 0),
    ],
    checks.top_unparsed_provinces: [(1, None, 1)],
    steps.dedupe_keep_first: [
        ("01", 1, "North", "First", "10", "5", "5"),
        ("01", 2, "North", "Mill, The (Old)", "2.467", "1.234", "1.233"),
        ("10", 2, "West", "Ford", "3.001.002", "1.500.501", "1.500.501"),
        ("10", 3, "West", "Gap", "40", None, "21"),
    ],
    steps.rename_positional: [
        ("pobmun2008.csv", 3, "1", "North", "2", "Mill", "2.460", None, "7", None),
        ("pobmun2009.csv", 1, *[None] * 7, "file does not have 7 columns"),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_rows(spark, folder, query):
    assert collect_sorted_rows(query(spark, folder).drop("country_id")) == [
        pytest.approx(row) for row in EXPECTED[query]
    ]


def test_star_schema_keeps_first_municipality_name_and_max_of_each_measure(
    spark, folder
):
    tables = star.build_star({"population": transform.clean_population(spark, folder)})
    assert collect_sorted_rows(tables["dim_municipality"]) == [
        (1, 1, 2, "Mill The Old"),
        (1, 10, 2, "Ford"),
    ]
    assert collect_sorted_rows(
        tables["fact_population_municipality"].filter("ref_year = 2009")
    ) == [(1, 1, 2, 2009, 100, 60, 60)]


def test_profiles_report_inferred_column_types(spark, folder):
    (deaths_profile,) = collect_sorted_rows(
        profiles.table_profile(spark, folder).filter("table_name = 'raw_deaths'")
    )
    expected_schema = "causa_de_muerte string, sexo string, provincias string, periodo bigint, total string"
    assert deaths_profile == (1, "raw_deaths", 7, 5, 2, expected_schema)
    column_types_df = ingest.landed_column_types(spark, folder).filter(
        "file_name = 'pobmun2008.csv'"
    )
    inferred_types = [
        data_type
        for _, data_type in collect_sorted_rows(
            column_types_df, "field_no", "inferred_type"
        )
    ]
    assert inferred_types == [
        "bigint",
        "string",
        "bigint",
        "string",
        "double",
        "double",
        "bigint",
    ]
