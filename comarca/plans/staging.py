"""Staging layer: stores the cleaned datasets for each country that delivered all four without errors."""

import dataclasses
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comarca.operators.cleaning import union_by_name, union_with_source
from comarca.operators.distribution import KeySet, lookup_join
from comarca.operators.profile import table_shape
from comarca.plans import landing
from comarca.plans.cleaning import CleaningResult, clean_dataset
from comarca.plans.lake import Lake
from comarca.runtime import checkpoint, run_concurrently
from comarca.sources import filesystem
from comarca.sources.csv_files import (
    NO_CHECKSUM_FS_OPTIONS,
    LOSSLESS_CSV_OPTIONS,
    ParseResult,
)
from comarca.sources.datasets import COUNTRY_COL, DATASETS, FILE_KEY, SCHEMAS, Tables
from comarca.sources.tables import StoredTable

STAGING_SCHEMAS = {
    "population": """
        country_id long, file_name string, line_no long, cpro string, cpro_name string, mun_number long,
        mun_name string, population long, male long, female long, ref_year long""",
    "geography": SCHEMAS["staged_geography"],
    "sector": "country_id long, cpro string, cpro_name string, economic_sector string, ref_year long, total double",
    "deaths": SCHEMAS["staged_deaths"],
}
QUARANTINE_SCHEMA = (
    "country_id long, file_name string, line_no long, reason string, record string"
)
# The column summed as a control total to verify that each dataset was fully staged.
CONTROL_COLUMNS = {
    "population": "population",
    "geography": "codauto",
    "sector": "total",
    "deaths": "total",
}


class StagingResult(NamedTuple):
    """Result of a staging run.

    `outcome` has each country's `status` and one received-row-count column per dataset. `tables` contains only
    the countries written by this run, excluding other countries' data from earlier runs.
    """

    outcome: DataFrame
    tables: Tables


def _get_partition_columns(dataset: str) -> tuple[str, ...]:
    """Return a dataset's partition columns. The lookup has only a few dozen rows per country, so it is unpartitioned."""
    return (COUNTRY_COL,) if dataset in landing.FILE_PATTERNS else ()


def get_staging_table(lake: Lake, dataset: str) -> StoredTable:
    """Return the staging table for a dataset."""
    return lake.country_table(
        f"staging/{dataset}",
        STAGING_SCHEMAS[dataset],
        partition_by=_get_partition_columns(dataset),
    )


def get_quarantine_table(lake: Lake, dataset: str) -> StoredTable:
    """Return a dataset's quarantine table, which holds rejected rows as JSON and rejected files with a null `line_no`."""
    return lake.table(f"quarantine/{dataset}", QUARANTINE_SCHEMA)


def get_csv_table(
    lake: Lake, dataset: str, schema: StructType | str | None = None
) -> StoredTable:
    """Return the CSV copy of a staging dataset, with a header row, for external tools and manual edits."""
    table_options = {
        "partition_by": _get_partition_columns(dataset),
        "file_format": "csv",
        "options": LOSSLESS_CSV_OPTIONS | NO_CHECKSUM_FS_OPTIONS,
    }
    return lake.country_table(
        f"staging_csv/{dataset}", schema or STAGING_SCHEMAS[dataset], **table_options
    )


def export_csv(lake: Lake, dataset: str, df: DataFrame) -> None:
    """Overwrite the CSV copy of a dataset."""
    get_csv_table(lake, dataset, df.schema).replace(df)


def sync_csv_copy(lake: Lake, dataset: str, countries: KeySet) -> DataFrame:
    """Overwrite the CSV files for `countries` with their staged rows, and return those rows.

    The rows are already partitioned by country or country group, so they are copied without a shuffle.
    """
    staged_df = countries.restrict(get_staging_table(lake, dataset).read(countries))
    dataclasses.replace(get_csv_table(lake, dataset), clustered=False).replace(
        staged_df, countries
    )
    return staged_df


def import_csv(
    lake: Lake, dataset: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV copy using its declared schema. Fails if the copy is missing or its header does not match."""
    table = get_csv_table(lake, dataset, schema)
    filesystem.require_paths(lake.spark, table.path)
    return table.read()


def read_staging_csv(
    lake: Lake, schemas: Mapping[str, StructType | str] = STAGING_SCHEMAS
) -> Tables:
    """Read the four CSV copies, including any manual edits. Fails fast if one is missing."""
    return {
        dataset: import_csv(lake, dataset, schemas[dataset]) for dataset in DATASETS
    }


def read_staging(lake: Lake) -> Tables:
    """Read the four staging datasets. Fails if one was never written."""
    tables = {dataset: get_staging_table(lake, dataset) for dataset in DATASETS}
    filesystem.require_paths(lake.spark, *(table.path for table in tables.values()))
    return {dataset: table.read() for dataset, table in tables.items()}


def stage_dataset(dataset: str, cleaned: CleaningResult, lake: Lake) -> DataFrame:
    """Overwrite a staging dataset and its quarantine for all countries, even those with errors, and read it back."""
    table = get_staging_table(lake, dataset)
    # Take the countries from the received counts to avoid another scan of the rows.
    target_table = (
        table.layout_for(KeySet(cleaned.received)) if table.partition_by else table
    )
    write_tasks = [partial(target_table.replace, cleaned.rows)]
    if cleaned.quarantined is not None:
        write_tasks.append(
            partial(get_quarantine_table(lake, dataset).replace, cleaned.quarantined)
        )
    run_concurrently(lake.spark, write_tasks)
    return table.read()


def _add_unusable_files_to_quarantine(
    cleaned: CleaningResult, files: DataFrame | None
) -> CleaningResult:
    if files is None:
        return cleaned
    rejected_files = files.selectExpr(
        *FILE_KEY, "bigint(NULL) AS line_no", "reason", "string(NULL) AS record"
    )
    return cleaned._replace(
        quarantined=union_by_name(filter(None, [rejected_files, cleaned.quarantined]))
    )


def stage_raw(
    raw_tables: Tables,
    lake: Lake,
    *,
    repairs: bool,
    decimal_comma: bool = False,
    unusable_files: Tables | None = None,
) -> StagingResult:
    """Clean and stage the four raw tables.

    `unusable_files` lists the unreadable files per dataset. A country with any such file is not staged.
    """

    def clean(dataset: str) -> CleaningResult:
        cleaned = clean_dataset(
            dataset, raw_tables[dataset], repairs=repairs, decimal_comma=decimal_comma
        )
        return _add_unusable_files_to_quarantine(
            cleaned, (unusable_files or {}).get(dataset)
        )

    return _validate_and_stage(clean, lake)


def clean_landed(
    lake: Lake,
    file_index: DataFrame,
    dataset: str,
    records: DataFrame | None = None,
    *,
    decimal_comma: bool = False,
) -> CleaningResult:
    """Clean a dataset from the landed files in `file_index`. Unusable files are quarantined in full."""
    raw_df = landing.read_landed(lake, file_index, dataset, records)
    files = landing.get_landed_files(file_index, dataset)
    cleaned = clean_dataset(dataset, raw_df, repairs=False, decimal_comma=decimal_comma)
    # A file counts as delivered even if it has no data rows.
    cleaned = cleaned._replace(
        received=files.selectExpr(COUNTRY_COL, "landed_rows AS raw_rows")
    )
    return _add_unusable_files_to_quarantine(
        cleaned, files.filter("reason IS NOT NULL")
    )


def stage_landed(
    lake: Lake,
    lookup: ParseResult,
    countries: KeySet | None = None,
    *,
    decimal_comma: bool = False,
) -> StagingResult:
    """Clean and stage the landed files and the lookup, optionally limiting the files to `countries`."""
    filesystem.require_paths(lake.spark, landing.get_file_index_table(lake).path)
    file_index = landing.get_file_index_table(lake).read()
    file_index = countries.restrict(file_index) if countries else file_index
    records = landing.scan_landed_records(lake, countries)

    def clean(dataset: str) -> CleaningResult:
        if dataset == "geography":
            return _add_unusable_files_to_quarantine(
                clean_dataset(dataset, lookup.rows, repairs=False), lookup.rejected
            )
        return clean_landed(
            lake, file_index, dataset, records, decimal_comma=decimal_comma
        )

    return _validate_and_stage(clean, lake)


def _validate_and_stage(
    clean_fn: Callable[[str], CleaningResult], lake: Lake
) -> StagingResult:
    """Validate every country before the first write, so that one that fails keeps its existing staging data."""
    cleaned = dict(
        zip(
            DATASETS,
            run_concurrently(
                lake.spark, (partial(clean_fn, dataset) for dataset in DATASETS)
            ),
        )
    )
    quarantined = {
        dataset: result.quarantined
        for dataset, result in cleaned.items()
        if result.quarantined is not None
    }
    outcome = checkpoint(
        _outcome(
            {dataset: result.received for dataset, result in cleaned.items()},
            quarantined,
        )
    )
    delivered_countries = KeySet(outcome.select(COUNTRY_COL))
    staged_countries = KeySet(get_staged_countries(outcome))

    def write_staging(dataset: str) -> DataFrame:
        get_staging_table(lake, dataset).replace(
            staged_countries.restrict(cleaned[dataset].rows), staged_countries
        )
        return sync_csv_copy(lake, dataset, staged_countries)

    def write_quarantine(dataset: str, df: DataFrame) -> None:
        get_quarantine_table(lake, dataset).replace(
            delivered_countries.restrict(df), delivered_countries
        )

    write_tasks = [partial(write_staging, dataset) for dataset in DATASETS]
    write_results = run_concurrently(
        lake.spark,
        write_tasks
        + [partial(write_quarantine, *item) for item in quarantined.items()],
    )
    return StagingResult(outcome, dict(zip(DATASETS, write_results)))


def _outcome(received: Tables, quarantined: Tables) -> DataFrame:
    """Return each country's `status` and received row count per dataset, excluding countries with only lookup data."""
    errors = union_by_name(
        df.selectExpr(COUNTRY_COL, "1L AS raw_rows") for df in quarantined.values()
    )
    grouped = union_with_source({**received, "faults": errors}, "kind").groupBy(
        COUNTRY_COL
    )
    sum_exprs = (
        F.expr(f"sum(raw_rows) FILTER (WHERE kind = '{source}') AS {source}")
        for source in (*DATASETS, "faults")
    )
    any_missing_expr = " OR ".join(f"{dataset} IS NULL" for dataset in DATASETS)
    status_expr = f"CASE WHEN {any_missing_expr} THEN 'missing_input' WHEN faults > 0 THEN 'stopped' ELSE 'staged' END AS status"
    deliveries = grouped.agg(*sum_exprs).filter(
        "coalesce(population, sector, deaths) IS NOT NULL"
    )
    return deliveries.selectExpr(COUNTRY_COL, status_expr, *DATASETS)


def get_staged_countries(outcome: DataFrame) -> DataFrame:
    """Return the countries written by a staging run."""
    return outcome.filter("status = 'staged'").select(COUNTRY_COL)


def build_staging_report(staged: StagingResult) -> DataFrame:
    """Report received row, staged row and null cell counts per country and dataset. Counts are null unless staged."""
    table_stats = {
        dataset: table_shape(df, [COUNTRY_COL]) for dataset, df in staged.tables.items()
    }
    count_cols = {
        "raw_rows": "raw_rows",
        "staged_rows": "row_count",
        "null_cells": "null_cells",
    }
    return (
        staged.outcome.unpivot(
            [COUNTRY_COL, "status"], list(DATASETS), "dataset", "raw_rows"
        )
        .join(
            union_with_source(table_stats, "dataset"), [COUNTRY_COL, "dataset"], "left"
        )
        .selectExpr(
            COUNTRY_COL,
            "dataset",
            "status",
            *(
                f"IF(status = 'staged', coalesce({source_col}, 0), NULL) AS {name}"
                for name, source_col in count_cols.items()
            ),
        )
    )


def build_freshness_report(
    staged: StagingResult, countries: DataFrame, fresh_files: DataFrame
) -> DataFrame:
    """Report total rows, rows from `fresh_files` and the control total per country and dataset; null unless staged."""

    def select_report_columns(dataset: str, df: DataFrame) -> DataFrame:
        file_name = (
            F.col("file_name")
            if "file_name" in df.columns
            else F.lit(landing.FILE_PATTERNS.get(dataset))
        )
        return df.select(
            COUNTRY_COL,
            file_name.alias("file_name"),
            F.col(CONTROL_COLUMNS[dataset]).alias("control"),
        )

    staged_df = union_with_source(
        {
            dataset: select_report_columns(dataset, df)
            for dataset, df in staged.tables.items()
        },
        "dataset",
    )
    metric_exprs = {
        "staged_rows": "count(*)",
        "fresh_rows": "count(fresh)",
        "control_total": "sum(double(control))",
    }
    flagged_df = lookup_join(
        staged_df, fresh_files.selectExpr(*FILE_KEY, "true AS fresh"), FILE_KEY, "left"
    )
    totals = flagged_df.groupBy(COUNTRY_COL, "dataset").agg(
        *(F.expr(expr).alias(name) for name, expr in metric_exprs.items())
    )
    return (
        countries.join(
            staged.outcome.filter("status = 'staged'").select(COUNTRY_COL, "status"),
            COUNTRY_COL,
            "left",
        )
        .withColumn("dataset", F.explode(F.lit(list(DATASETS))))
        .join(totals, [COUNTRY_COL, "dataset"], "left")
        .selectExpr(
            COUNTRY_COL,
            "dataset",
            "coalesce(status, 'stopped') AS status",
            *(
                f"nvl2(status, coalesce({name}, 0), NULL) AS {name}"
                for name in metric_exprs
            ),
        )
    )
