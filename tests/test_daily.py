"""End-to-end pipeline tests, covering CLI runs and reruns against an existing lake."""

import gzip
from pathlib import Path

import pytest

from comarca import cli
from comarca.plans import daily, landing, staging
from comarca.plans.run_log import RunLog
from comarca.plans.warehouse import Warehouse
from comarca.sources.csv_files import ParseResult
from comarca.sources.jdbc import in_process_database
from tests.samples import (
    DOWNLOADS,
    LOOKUP_CSV,
    raw_geography,
    source_lines,
    write_files,
)
from tests.support import get_data_dir, collect_sorted_rows, settings


def build_cli_args(command, lake, **input_dirs):
    options = [
        arg for option, path in input_dirs.items() for arg in (f"--{option}", path)
    ]
    return [command, "--lake", lake.root, "--namespace", lake.namespace, *options]


def test_daily_and_load_sql_commands_populate_warehouse_and_database(
    spark, lake, tmp_path
):
    downloads_dir = write_files(tmp_path / "downloads", 1, DOWNLOADS)
    geography_dir = write_files(tmp_path / "geography", 1, {"lookup.csv": LOOKUP_CSV})
    assert (
        cli.main(
            [
                *build_cli_args(
                    "daily", lake, downloads=downloads_dir, geography=geography_dir
                ),
                "--decimal-comma",
            ]
        )
        == 0
    )

    tables = Warehouse(lake).read()
    assert collect_sorted_rows(tables["dim_municipality"]) == [
        (1, 1, 2, "Mill; The Old"),
        (1, 10, 2, "Ford"),
    ]
    assert collect_sorted_rows(tables["fact_economic_sector"]) == [
        (1, 1, 2009, "Farming", 7.25)
    ]
    dashboard_df = spark.read.parquet(lake.path("reports/deaths_by_cause_sex_autonomy"))
    assert collect_sorted_rows(dashboard_df, "codauto_name", "total_deaths") == [
        ("Coast", 1000),
        ("Uplands The", 1000),
    ]

    with in_process_database(spark) as database, settings(
        spark, {"spark.comarca.jdbc.url": database.url}
    ):
        assert cli.main(["load-sql", "--lake", lake.root]) == 0
        totals_df = database.query(
            "SELECT population_total FROM dw.fact_population_municipality"
        )
        assert collect_sorted_rows(totals_df) == [(9,), (2467,)]


def test_rebuild_command_repairs_legacy_landed_files(spark, lake, tmp_path):
    files = {
        name: text.replace(",", "").replace(";", ",")
        for name, text in DOWNLOADS.items()
    }
    files["pobmun2009.csv"] = (
        "Title,,,,,,\nA,B,C,D,E,F,G\n1.0,North,1.0,First,2,1,1\n10.0,West,2.0,Ford,9,4,5\n"
    )
    write_files(
        tmp_path / "landed",
        2,
        files | {"pobmun2010.csv": "Title with a column too many,,,,,,,\n"},
    )
    write_files(tmp_path / "geography", 2, {"lookup.csv": LOOKUP_CSV})
    landed_dir = write_files(tmp_path / "landed", 1, files)
    geography_dir = write_files(tmp_path / "geography", 1, {"lookup.csv": LOOKUP_CSV})
    exit_code = cli.main(
        [
            *build_cli_args(
                "rebuild", lake, landed=landed_dir, geography=geography_dir
            ),
            "--repairs",
        ]
    )
    assert exit_code == daily.RunExitCode.NOT_STAGED
    assert collect_sorted_rows(
        Warehouse(lake).read()["fact_population_municipality"]
    ) == [(1, 10, 2, 2009, 9, 4, 5)]


def test_query_command_writes_result(spark, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "query",
                "dim_sex",
                "--data",
                get_data_dir("sf0.001"),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert ("Mujeres",) in collect_sorted_rows(spark.read.parquet(output_path), "sex")


def test_country_failing_validation_keeps_existing_staging_and_warehouse_rows(
    spark, lake
):
    geography = ParseResult(raw_geography(spark, 1, 2))
    daily.run_from_downloads(
        source_lines(spark, {1: DOWNLOADS, 2: DOWNLOADS}), geography, lake
    )
    original_files = set(
        Path(lake.path("staging_csv/population/country_id=2")).iterdir()
    )

    def make_downloads(total):
        return DOWNLOADS | {
            "pobmun2009.csv": DOWNLOADS["pobmun2009.csv"].replace("2.467", total)
        }

    totals_df = daily.run_from_downloads(
        source_lines(spark, {1: make_downloads("1"), 2: make_downloads("x")}),
        geography,
        lake,
    )
    assert collect_sorted_rows(
        totals_df, "country_id", "exit_code", "population_sum"
    ) == [(1, 0, 10), (2, 2, 2476)]
    for population_df in (
        staging.read_staging(lake)["population"],
        staging.import_csv(lake, "population"),
    ):
        assert collect_sorted_rows(population_df, "country_id", "population") == [
            (1, 1),
            (1, 9),
            (2, 9),
            (2, 2467),
        ]
    quarantined_df = staging.get_quarantine_table(lake, "population").read()
    assert collect_sorted_rows(quarantined_df, "country_id", "line_no", "reason") == [
        (2, 3, "unreadable pob")
    ]
    assert all(path.exists() for path in original_files)


def test_stages_run_independently_and_load_reads_edited_csv(spark, lake, tmp_path):
    gzipped_files = {
        f"{name}.gz": gzip.compress(text.encode()) for name, text in DOWNLOADS.items()
    }
    assert (
        cli.main(
            build_cli_args(
                "land",
                lake,
                downloads=write_files(tmp_path / "downloads", 1, gzipped_files),
            )
        )
        == 0
    )
    assert (
        cli.main(
            build_cli_args(
                "rebuild",
                lake,
                geography=write_files(tmp_path / "geography", 1, {"a": LOOKUP_CSV}),
            )
        )
        == 0
    )
    assert collect_sorted_rows(
        Warehouse(lake).read()["fact_population_municipality"], "population_total"
    ) == [(9,), (2467,)]

    (csv_path,) = Path(lake.path("staging_csv/population/country_id=1")).glob("part-*")
    csv_path.write_text(csv_path.read_text().replace("2467", "2500"))
    assert cli.main([*build_cli_args("load", lake), "--csv"]) == 0
    assert collect_sorted_rows(
        Warehouse(lake).read()["fact_population_municipality"], "population_total"
    ) == [(9,), (2500,)]


def test_invalid_lookup_file_fails_its_country_and_all_control_totals_are_written(
    spark, lake, tmp_path, capsys
):
    for country in range(1, 61):
        downloads_dir = write_files(
            tmp_path / "downloads",
            country,
            DOWNLOADS if country == 1 else {"a.csv": b"%PDF"},
        )
    geography_dir = write_files(
        tmp_path / "geography", 1, {"lookup.csv": LOOKUP_CSV, "more.csv": "A;B\n1;2"}
    )
    assert (
        cli.main(
            build_cli_args(
                "daily", lake, downloads=downloads_dir, geography=geography_dir
            )
        )
        == daily.RunExitCode.NOT_STAGED
    )
    totals_df = spark.read.parquet(lake.path(f"reports/{daily.CONTROL_TOTALS}"))
    assert collect_sorted_rows(totals_df, "country_id", "exit_code") == [
        (country, 2) for country in range(1, 61)
    ]
    assert len(capsys.readouterr().out.splitlines()) == 61


@pytest.mark.parametrize(
    ("failures", "last_entries"),
    [
        (2, [("landing", 3, "succeeded"), ("cleaning", 1, "failed")]),
        (3, [("landing", 3, "failed")]),
    ],
)
def test_only_landing_stage_is_retried(
    spark, lake, monkeypatch, failures, last_entries
):
    def raise_storage_error(*_, **__):
        raise OSError("storage is unreachable")

    attempts = iter([raise_storage_error] * failures + [landing.land])
    monkeypatch.setattr(landing, "land", lambda *args: next(attempts)(*args))
    monkeypatch.setattr(staging, "stage_landed", raise_storage_error)
    log = RunLog(lake, pause_seconds=0)
    with pytest.raises(OSError, match="unreachable"):
        daily.run_from_downloads(
            source_lines(spark, {1: DOWNLOADS}),
            ParseResult(raw_geography(spark, 1)),
            lake,
            log=log,
        )
    entries = collect_sorted_rows(
        log.table.read().filter("country_id IS NULL"), "stage", "attempt", "status"
    )
    assert entries == sorted(
        [("landing", 1, "failed"), ("landing", 2, "failed"), *last_entries]
    )


def test_import_csv_raises_when_export_is_missing(lake):
    with pytest.raises(FileNotFoundError):
        staging.import_csv(lake, "population")
