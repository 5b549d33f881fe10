"""Test loading into a warehouse that already contains data."""

import pytest

from comarca.plans import redelivery, star
from comarca.plans.reports import dashboards
from comarca.plans.run_log import RunLog
from comarca.plans.warehouse import (
    LoadStopped,
    Warehouse,
    get_findings_table,
    refresh_warehouse,
)
from comarca.sources.jdbc import Database
from tests.samples import staged_rows, build_staged_tables
from tests.support import collect_sorted_rows, settings


def test_schema_has_ten_tables_and_eleven_foreign_keys_in_dependency_order():
    foreign_keys = [
        (star.TABLES.index(parent), index)
        for index, spec in enumerate(star.TABLES)
        for parent in spec.parents
    ]
    assert (len(star.TABLES), len(foreign_keys)) == (10, 11)
    assert all(parent_index < child_index for parent_index, child_index in foreign_keys)


def test_refresh_replaces_only_valid_countries(spark, lake):
    warehouse = Warehouse(lake)
    dashboards.publish(
        refresh_warehouse(
            build_staged_tables(spark, *map(staged_rows, range(1, 6))), warehouse
        ),
        warehouse,
    )

    changed = staged_rows(1, 20)
    orphaned = staged_rows(2, 20, deaths_province="99")
    incomplete = staged_rows(3, 20) | {"sector": []}
    without_deaths = staged_rows(4, 20, deaths_province=None)
    findings_df = refresh_warehouse(
        build_staged_tables(spark, changed, orphaned, incomplete, without_deaths),
        warehouse,
    )

    statuses = dict(collect_sorted_rows(findings_df, "country_id", "status"))
    assert statuses == {1: "loaded", 2: "refused", 3: "missing_input", 4: "loaded"}
    assert collect_sorted_rows(
        get_findings_table(lake).read().filter("orphan_rows > 0"), "country_id"
    ) == [(2,)]
    for deaths_df in (
        warehouse.read()["fact_deaths"],
        spark.table(f"{lake.namespace}.fact_deaths"),
    ):
        assert collect_sorted_rows(deaths_df, "country_id", "total_deaths") == [
            (1, 20),
            (2, 10),
            (3, 10),
            (5, 10),
        ]
    assert spark.table(f"{lake.namespace}.dim_sex").count() == 5
    published_df = dashboards.publish(findings_df, warehouse).filter(
        "report = 'deaths_by_cause_sex_autonomy'"
    )
    assert collect_sorted_rows(
        published_df, "country_id", "refreshed", "control_total"
    ) == [
        (1, True, 20),
        (2, False, 10),
        (3, False, 10),
        (4, True, 0),
    ]


def test_interrupted_load_is_logged_as_failed_and_completes_on_restart(spark, lake):
    warehouse = Warehouse(lake)
    staged_tables = build_staged_tables(spark, staged_rows(1), staged_rows(2))
    run_log = RunLog(lake)
    with pytest.raises(LoadStopped):
        run_log.run(
            "loading",
            lambda: refresh_warehouse(
                staged_tables, warehouse, stop_after=star.FACT_DEATHS
            ),
        )
    assert collect_sorted_rows(run_log.table.read(), "status") == [("failed",)]
    assert not warehouse.table(star.FACT_SECTOR).exists()

    refresh_warehouse(staged_tables, warehouse)
    for name, stored_df in warehouse.read().items():
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            star.build_star(staged_tables)[name]
        )


def test_duplicate_population_keys_log_warning(spark, caplog):
    star.materialize_population_fact(
        build_staged_tables(spark, *[staged_rows(1)] * 3)["population"]
    )
    assert "2 surplus population rows" in caplog.text


def test_failed_append_is_rolled_back_and_duplicate_append_is_rejected(
    spark, lake, monkeypatch
):
    def failing_append(warehouse, spec, rows):
        if spec is star.FACT_SECTOR:
            raise OSError("storage is unreachable")
        original_append(warehouse, spec, rows)

    def run_append():
        report_df = redelivery.append_all_tables(
            build_staged_tables(spark, staged_rows(1, 20), staged_rows(2)), warehouse
        )
        return set(
            collect_sorted_rows(
                report_df, "country_id", "status", "existing_rows", "stored_rows"
            )
        )

    original_append = Warehouse.append
    warehouse = Warehouse(lake)
    refresh_warehouse(build_staged_tables(spark, staged_rows(1)), warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(Warehouse, "append", failing_append)
        run_append()
    assert run_append() == {(1, "clash", 1, 1), (2, "appended", 0, 1)}
    assert run_append() == {(1, "clash", 1, 1), (2, "clash", 1, 1)}


def read_fact_deaths(warehouse):
    return collect_sorted_rows(
        warehouse.database.query("SELECT country_id, total_deaths FROM dw.fact_deaths")
    )


def test_jdbc_settings_are_read_from_session_and_repr_hides_password(spark):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    with settings(
        spark,
        {
            "spark.comarca.jdbc.url": "jdbc:example:x",
            "spark.comarca.jdbc.password": "made-up",
        },
    ):
        database = Database.from_settings(spark)
    assert (database.url, database.properties) == (
        "jdbc:example:x",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
