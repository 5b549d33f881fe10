"""Tests for jobs with too many countries to give each its own partition. All rows are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

from tests.samples import DOWNLOADS, raw_geography, source_lines, staged_rows, update
from tests.support import assert_matches_sql, collect_sorted_rows, write_datasets
from tests.test_queries_match_sql import QUERIES, SQL_BY_QUERY

COUNTRIES = range(1, 25)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def build_country_datasets(country):
        fields = "1.0", "North", "2", "Mill", "10", "4", "6"
        return {
            **{f"staged_{name}": rows for name, rows in staged_rows(country).items()},
            **{
                f"restaged_{name}": rows
                for name, rows in staged_rows(country + 12, 20).items()
            },
            "raw_population": [
                (country, "pobmun2020.csv", line_no, *fields) for line_no in (1, 2)
            ],
            "raw_sector": [(country, 1, "01 North", "Farming", "2020T1", "12")],
            "raw_deaths": [
                (country, 1, "007  Fever", "Total", "01 North", "2020", "5")
            ],
            "downloads": [
                (country, "pobmun2010.csv", DOWNLOADS["pobmun2009.csv"].encode())
            ],
            "population_updates": [
                update(
                    country, 30, country=country, year=2020 + country % 2, kind="year"
                )
            ],
        }

    datasets = {
        name: [
            row
            for country in COUNTRIES
            for row in build_country_datasets(country)[name]
        ]
        for name in build_country_datasets(0)
    }
    datasets["population_updates"] = datasets["population_updates"][::3]
    datasets["raw_geography"] = collect_sorted_rows(raw_geography(spark, *COUNTRIES))
    datasets["source_lines"] = collect_sorted_rows(
        source_lines(spark, dict.fromkeys(COUNTRIES, DOWNLOADS))
    )
    return write_datasets(tmp_path_factory.mktemp("many_countries"), datasets)


@pytest.fixture
def run(spark, folder, lake, monkeypatch):
    monkeypatch.setattr("comarca.plans.lake.new_folder", lambda _: lake.root)
    return lambda name: QUERIES[name](spark, folder)


def max_partition_count(lake):
    """Return the maximum number of non-empty country partitions in any staging or warehouse table."""
    partition_dirs = Path(lake.root).rglob("country_*=*")
    non_empty_dirs = (
        path
        for path in partition_dirs
        if any(file.stat().st_size for file in path.rglob("part-*"))
    )
    table_paths = (path.relative_to(lake.root).parts[:2] for path in non_empty_dirs)
    return max(
        Counter(
            table_path for table_path in table_paths if table_path[0] != "landed"
        ).values()
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_population_fact",
        "stream_population_upsert",
        "transform_to_staging",
    ],
)
def test_partition_count_is_bounded_with_many_countries(run, folder, lake, name):
    assert_matches_sql(run(name), folder, SQL_BY_QUERY[name])
    assert max_partition_count(lake) <= 16


def test_restaged_countries_share_partitions(run, lake):
    report_df = run("restage_landed_files").filter("dataset = 'population'")
    assert collect_sorted_rows(
        report_df, "country_id", "staged_rows", "fresh_rows"
    ) == [(country, 4, 2) for country in COUNTRIES]
    assert max_partition_count(lake) <= 16


def test_small_download_lands_as_exactly_one_file(run, folder, lake):
    assert_matches_sql(
        run("read_population_files"), folder, SQL_BY_QUERY["read_population_files"]
    )
    assert len(list(Path(lake.root).glob("landed/country_id=*/file_name=*/*"))) == len(
        COUNTRIES
    )
