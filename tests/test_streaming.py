"""Test streaming jobs that start after a backfill or crash between writing a batch and committing it."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from comarca.plans.staging import get_staging_table
from comarca.plans.star import FACT_POPULATION, build_star
from comarca.plans.updates import read_fact_with_outcomes
from comarca.plans.warehouse import Warehouse
from comarca.queries.inputs import seed_population_warehouse
from comarca.sources.datasets import FILE_KEY, SCHEMAS
from comarca.streaming import jobs
from comarca.streaming.inbox import FileStreamSource, replay
from tests.samples import staged_rows, build_staged_tables, update
from tests.support import make_arrow_table, make_df, collect_sorted_rows


@pytest.fixture
def star(spark):
    return build_star(build_staged_tables(spark, staged_rows(1)))


@pytest.fixture(params=["crashes", "backfill"])
def deliver(request, spark, tmp_path, monkeypatch):
    """Return a function that feeds batches to a job, retrying each after a crash or backfilling the first."""

    def crash_before_commit(job, source):
        def apply_then_fail(batch, batch_id):
            original_apply(batch, batch_id)
            raise RuntimeError("crash before the commit")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash before the commit"
        ):
            original_apply = job.apply
            patch.setattr(job, "apply", apply_then_fail)
            source.drain(job)

    def deliver_batches(job, dataset, *batches):
        if request.param == "backfill":
            replay(
                make_df(spark, SCHEMAS[dataset], batches[0]).coalesce(1),
                job,
                FILE_KEY if "raw" in dataset else (),
            )
            batches = batches[1:]
        (tmp_path / "inbox").mkdir()
        source = FileStreamSource(str(tmp_path / "inbox"), SCHEMAS[dataset])
        for batch_index, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(SCHEMAS[dataset], rows),
                f"{source.path}/{batch_index}.parquet",
            )
            if request.param == "crashes":
                crash_before_commit(job, source)
            source.drain(job)
        return job.read()

    return deliver_batches


def test_job_rejects_mismatched_checkpoint(spark, lake, tmp_path):
    job = jobs.PopulationFactJob(lake)
    schema = SCHEMAS["staged_population"]
    make_df(spark, schema, staged_rows(1)["population"]).write.parquet(
        input_dir := str(tmp_path / "inbox")
    )
    FileStreamSource(input_dir, schema).drain(job)
    with pytest.raises(StreamingQueryException, match="ForeignProgress"):
        FileStreamSource(input_dir, schema, str(tmp_path / "other_progress")).drain(job)


def test_population_files_are_staged_exactly_once(lake, deliver):
    def make_file_rows(name, *totals):
        return [
            (1, name, line_no, "1.0", "North", "2", "Mill", total, "4", "6")
            for line_no, total in enumerate(totals)
        ]

    job = jobs.PopulationStagingJob(lake, repairs=True)
    files = make_file_rows("pobmun2020.csv", "1", "2", "2"), make_file_rows(
        "pobmun2008.csv", "3", "4", "x"
    )
    staged_df = deliver(job, "raw_population", *files)
    assert collect_sorted_rows(staged_df, "ref_year", "population") == [
        (2008, 4),
        (2020, 2),
        (2020, 2),
    ]
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(
        get_staging_table(lake, "population").read()
    )
    assert collect_sorted_rows(job.quarantine.read(), "reason") == [("unreadable pob",)]


def test_population_rows_with_same_key_merge_across_batches(lake, deliver):
    def make_batch(*country_totals):
        return [
            row for pair in country_totals for row in staged_rows(*pair)["population"]
        ]

    fact_df = deliver(
        jobs.PopulationFactJob(lake),
        "staged_population",
        make_batch((1, 30), (2, 10)),
        make_batch((1, 20), (1, 20)),
    )
    assert collect_sorted_rows(
        fact_df, "country_id", "population_total", "source_rows"
    ) == [(1, 30, 3), (2, 10, 1)]
    assert collect_sorted_rows(
        Warehouse(lake).table(FACT_POPULATION).read(), "population_total"
    ) == [(10,), (30,)]


def test_later_staged_rows_do_not_overwrite_correction(spark, lake, star):
    warehouse = seed_population_warehouse(star, lake)
    corrections_df = make_df(spark, SCHEMAS["population_updates"], [update(1, 7)])
    replay(
        corrections_df,
        jobs.PopulationCorrectionsJob(warehouse, star["dim_municipality"]),
    )
    replay(
        build_staged_tables(spark, staged_rows(1, 50))["population"],
        job := jobs.PopulationFactJob(lake),
    )
    assert collect_sorted_rows(job.read(), "population_total", "source_rows") == [
        (7, 2)
    ]
    assert collect_sorted_rows(
        read_fact_with_outcomes(warehouse), "outcome", "update_id"
    ) == [("updated", 1)]


def test_deaths_are_aggregated_exactly_once(lake, star, deliver):
    matched = staged_rows(1)["deaths"]
    unmatched = staged_rows(1, deaths_province="99")["deaths"]
    totals_df = deliver(
        jobs.DeathsDashboardJob(lake, star["dim_province"]),
        "staged_deaths",
        unmatched,
        matched * 2,
        matched,
    )
    assert collect_sorted_rows(totals_df, "total_deaths", "fact_rows") == [(30, 3)]


def test_out_of_order_correction_does_not_overwrite_newer_one(lake, star, deliver):
    job = jobs.PopulationCorrectionsJob(
        seed_population_warehouse(star, lake), star["dim_municipality"]
    )
    newer = update(1, 30, day=3)
    older = update(2, 20, day=2)
    unmatched = update(3, 9, municipality=9)
    fact_df = deliver(job, "population_updates", [newer], [older, unmatched])
    assert collect_sorted_rows(fact_df, "population_total", "update_id") == [(30, 1)]
    assert collect_sorted_rows(job.quarantine.read(), "update_id") == [(3,)]


def test_duplicate_in_later_batch_counts_as_redelivery(lake, star, deliver):
    matched = update(1, 30)
    unmatched = update(2, 30, municipality=None)
    job = jobs.UpdateMonitorJob(lake, star["dim_municipality"])
    counts_df = deliver(
        job,
        "population_updates",
        [matched, unmatched, unmatched],
        [matched, unmatched, update(3, 9, day=None)],
    )
    assert collect_sorted_rows(
        counts_df, "updates", "redeliveries", "late_updates", "unknown_updates"
    ) == [(2, 3, 0, 1)]
