"""Tests comparing each query with its DuckDB reference SQL on generated and edge-case data."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from comarca import queries
from tests.awkward_data import generate_edge_case_datasets
from tests.support import assert_matches_sql, get_data_dir, write_datasets

QUERIES = queries.by_name()
SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected comparisons concurrently, since each query uses only about one core on data this small."""
    data_dirs = {
        "generated": get_data_dir("sf0.001"),
        "awkward": write_datasets(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_datasets()
        ),
    }

    def compare(name, data):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[data]), data_dirs[data], SQL_BY_QUERY[name]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {(case["name"], case["data"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["generated", "awkward"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


def test_only_estimators_and_binary_readers_lack_reference_sql():
    assert QUERIES.keys() - SQL_BY_QUERY.keys() == {
        "approx_distinct_profile",
        "approx_population_quantiles",
        "cluster_provinces_by_sector",
        "model_province_mortality",
        "predict_population_decline",
        "land_spreadsheet_sources",
        "read_text_downloads",
        "read_workbook_rows",
        "restage_landed_files",
    }
