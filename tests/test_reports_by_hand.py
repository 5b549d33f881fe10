"""Test reports and data quality checks on one synthetic country against manually calculated results."""

import statistics

import pytest

from comarca.queries import checks, reports, steps
from tests.support import get_data_dir, collect_sorted_rows, write_datasets

# Province 9 is not in the lookup.
GEOGRAPHY = [
    (1, "Uplands", "01", "North"),
    (1, "Uplands", "02", "East"),
    (2, "Coast", "10", "West"),
]
# Columns: province, municipality, name, year, total population, male population, female population.
TOWNS = [
    (1, 1, "Mill", 2020, 100, 40, 60),
    (1, 2, "Ford", 2020, 300, 100, 200),
    (1, 2, "Ford", 2020, 290, 160, 130),
    (2, 1, "Cove", 2020, 600, 300, 300),
    (9, 1000, "Lost", 2020, 1000, 500, 500),
]
# Columns: province, year, sex, cause, deaths.
DEATHS = [
    (1, 2020, "Total", "001-099", 8),
    (2, 2020, "Total", "001-099", 6),
    (9, 2020, "Total", "001-099", 5),
    (1, 2020, "Mujeres", "007", 1),
    (1, 2020, "Mujeres", "007", 3),
    (10, 2020, "Mujeres", "007", 2),
]
# Columns: province, year, sector, share.
SHARES = [
    (1, 2020, "Farming", 10),
    (1, 2020, "Services", 89),
    (2, 2020, "Farming", 20),
    (9, 2020, "Farming", 50),
]
CAUSES = {"001-099": "All", "007": "Fever"}

POPULATION_HISTORY = {
    "towns": [
        (1, mun_number, name, year, total, 0, total)
        for mun_number, name, year, total in [
            (5, "Mill", 2010, 50),
            (5, "Mill", 2011, 40),
            (5, "New Mill", 2012, 40),
            (5, "Mill", 2015, 20),
            (5, "Mill", 2016, 0),
            (3, "Mill", 2017, 7),
        ]
    ]
}
DEATHS_SERIES = {
    "deaths": [
        (1, year, "Total", "007", n)
        for year, n in {2014: 9, 2016: 1, 2017: 2, 2019: 6, 2020: 9}.items()
    ]
}
FOUR_CAUSES = {
    "deaths": [
        (1, 2020, "Total", cause, n)
        for cause, n in {"a": 1, "c": 3, "b": 3, "d": 1, "": 9}.items()
    ]
}
OVERSIZED = {
    "towns": [(1, 1, "𝄞" * 101, 2020, 2**31, 1, 1), (1, 2, "x" * 200, 2020, 1, None, 1)]
}
NO_SHARES_OR_DEATHS = {"shares": [], "deaths": []}

# Each case is (query, overrides for the default input rows, expected rows without country_id).
CASES = [
    (
        reports.deaths_by_cause_sex_autonomy,
        {},
        [
            (1, "001-099", "Total", "Uplands", "All", 14),
            (1, "007", "Mujeres", "Uplands", "Fever", 4),
            (2, "007", "Mujeres", "Coast", "Fever", 2),
        ],
    ),
    (
        reports.sector_share_by_autonomy,
        {},
        [
            (1, "Farming", 2020, "Uplands", 15, 2),
            (1, "Services", 2020, "Uplands", 89, 1),
        ],
    ),
    (reports.population_by_sex, {}, [(2020, 1000, 1060, 2000, 4, 1060 / 2060)]),
    (
        reports.star_join_deaths,
        {"deaths": DEATHS[2::3]},
        [(2, "Coast", 10, "West", 2020, "Mujeres", "007", "Fever", 2)],
    ),
    (
        reports.star_join_population,
        {"towns": TOWNS[3:]},
        [(2, 1, 2020, 1, "Uplands", "East", "Cove", 600, 300, 300)],
    ),
    (
        reports.population_hierarchy_rollup,
        {},
        [
            (2020, "autonomy", 1, None, None, 1000, 500, 560, 3),
            (2020, "country", None, None, None, 1000, 500, 560, 3),
            (2020, "municipality", 1, 1, 1, 100, 40, 60, 1),
            (2020, "municipality", 1, 1, 2, 300, 160, 200, 1),
            (2020, "municipality", 1, 2, 1, 600, 300, 300, 1),
            (2020, "province", 1, 1, None, 400, 200, 260, 2),
            (2020, "province", 1, 2, None, 600, 300, 300, 1),
        ],
    ),
    (
        reports.deaths_cube,
        {},
        [
            (autonomy, year, sex, cause, deaths, row_count)
            for autonomy, deaths, row_count in [(None, 6, 3), (1, 4, 2), (2, 2, 1)]
            for year in (None, 2020)
            for sex in (None, "Mujeres")
            for cause in (None, "007")
        ],
    ),
    (
        reports.death_rates_by_autonomy,
        {},
        [
            (1, 2020, "Mujeres", "007", 1, 3, 260, 300_000 / 260),
            (1, 2020, "Total", "001-099", 2, 14, 1000, 1400),
        ],
    ),
    (
        reports.excess_deaths,
        DEATHS_SERIES,
        [
            (1, "Total", "007", 2014, 9, 0, None, None, None),
            (1, "Total", "007", 2016, 1, 1, None, None, None),
            (1, "Total", "007", 2017, 2, 2, None, None, None),
            (1, "Total", "007", 2019, 6, 3, 4, 2, 1.5),
            (1, "Total", "007", 2020, 9, 3, 3, 6, 3),
        ],
    ),
    (
        reports.leading_death_causes,
        FOUR_CAUSES,
        [
            (1, 2020, "Total", rank, cause, "", n, n / 8)
            for rank, cause, n in [(1, "b", 3), (2, "c", 3), (3, "a", 1)]
        ],
    ),
    (
        reports.province_year_summary,
        {},
        [
            (1, 2020, 400, 8, 20, "Services", 89),
            (2, 2020, 600, 6, 10, "Farming", 20),
            (9, 2020, 1000, 5, 5, "Farming", 50),
            (10, 2020, None, None, None, None, None),
        ],
    ),
    (
        reports.sector_mortality_correlation,
        {},
        [
            (
                2020,
                "Farming",
                "001-099",
                3,
                statistics.correlation([10, 20, 50], [20, 10, 5]),
            ),
            (2020, "Services", "001-099", 1, None),
        ],
    ),
    (
        reports.weighted_sector_share,
        {},
        [(2020, "Farming", 3, 2000, 33, 80 / 3), (2020, "Services", 1, 400, 89, 89)],
    ),
    (
        reports.sector_workers_estimate,
        {"shares": SHARES[:1]},
        [(1, 1, 2020, "Farming", 100, 10, 10), (1, 2, 2020, "Farming", 300, 10, 30)],
    ),
    (
        reports.largest_municipalities,
        {},
        [
            (2020, 1, 9, 1000, "Lost", 1000, 0.5),
            (2020, 2, 2, 1, "Cove", 600, 0.3),
            (2020, 3, 1, 2, "Ford", 300, 0.15),
            (2020, 4, 1, 1, "Mill", 100, 0.05),
        ],
    ),
    (reports.population_concentration, {}, [(2020, 4, 2000, 450, 3000 / 8000, 1)]),
    (
        reports.municipality_key,
        {"towns": TOWNS[3:]},
        [(2, 1, "Cove", "02001", False), (9, 1000, "Lost", None, True)],
    ),
    (
        reports.population_year_over_year,
        POPULATION_HISTORY,
        [
            (1, 3, 2017, 7, None, None, None),
            (1, 5, 2010, 50, None, None, None),
            (1, 5, 2011, 40, 50, -10, -20),
            (1, 5, 2012, 40, 40, 0, 0),
            (1, 5, 2015, 20, None, None, None),
            (1, 5, 2016, 0, 20, -20, -100),
        ],
    ),
    (
        reports.depopulation_streaks,
        POPULATION_HISTORY,
        [(1, 5, 1, 2015, 2016, 20, 0, True)],
    ),
    (
        reports.municipality_name_history,
        POPULATION_HISTORY,
        [
            (1, 3, 1, "Mill", 2017, 2017, True),
            (1, 5, 1, "Mill", 2010, 2011, False),
            (1, 5, 2, "New Mill", 2012, 2012, False),
            (1, 5, 3, "Mill", 2015, 2016, True),
        ],
    ),
    (
        reports.municipality_lineage,
        POPULATION_HISTORY,
        [(1, 3, 3, 2, 2010, 2017), (1, 5, 3, 2, 2010, 2017)],
    ),
    (
        checks.municipality_year_gaps,
        POPULATION_HISTORY,
        [(1, 5, 2013, 2014, 2, 40, 20)],
    ),
    (checks.check_total_is_sum, {}, [(1, 2, 2020, 300, 160, 200, -60)]),
    (
        checks.check_sector_shares_sum,
        {},
        [(1, 2020, 2, 99, True), (2, 2020, 1, 20, False), (9, 2020, 1, 50, False)],
    ),
    (checks.population_duplicate_count, {}, [(5, 1, 1, 1)]),
    (checks.check_primary_keys, {}, [("fact_deaths", "1|2020|Mujeres|007", 2)]),
    (
        checks.check_foreign_keys,
        {},
        [
            (child, "dim_province", "9", 1)
            for child in ("dim_municipality", "fact_deaths", "fact_economic_sector")
        ],
    ),
    (
        checks.check_type_bounds,
        OVERSIZED,
        [
            ("dim_municipality", "mun_name", 1, 202),
            ("fact_population_municipality", "population_total", 1, 2**31),
        ],
    ),
    (
        checks.check_not_null,
        OVERSIZED | NO_SHARES_OR_DEATHS,
        [
            *(("staged_geography", column, 3, 0) for column in ("codauto", "cpro")),
            *(("staged_population", column, 2, 0) for column in ("cpro", "female")),
            ("staged_population", "male", 2, 1),
            *(
                ("staged_population", column, 2, 0)
                for column in ("mun_number", "population", "ref_year")
            ),
        ],
    ),
]


def staged(towns=TOWNS, deaths=DEATHS, shares=SHARES):
    datasets = {
        "geography": GEOGRAPHY,
        "population": [
            (str(cpro), "", number, name, *totals, year)
            for cpro, number, name, year, *totals in towns
        ],
        "deaths": [
            (sex, year, n, str(cpro), "", cause, CAUSES.get(cause))
            for cpro, year, sex, cause, n in deaths
        ],
        "sector": [
            (str(cpro), "", sector, year, float(share))
            for cpro, year, sector, share in shares
        ],
    }
    return {
        f"staged_{name}": [(1, line_no, *row) for line_no, row in enumerate(rows)]
        for name, rows in datasets.items()
    }


@pytest.mark.parametrize(
    ("query", "given", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_query_returns_expected_rows(spark, tmp_path, query, given, expected):
    actual_df = query(spark, write_datasets(tmp_path, staged(**given))).drop(
        "country_id"
    )
    assert collect_sorted_rows(actual_df) == [pytest.approx(row) for row in expected]


def test_municipality_listing_is_sorted_by_key(spark):
    keys = [
        row[:3] for row in steps.sort_by_key(spark, get_data_dir("sf0.001")).collect()
    ]
    assert len(keys) > 100 and keys == sorted(keys)
