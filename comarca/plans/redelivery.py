"""Load a staged delivery into a populated warehouse, either as a reload with a diff report or as an append."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from comarca.operators.cleaning import union_with_source
from comarca.operators.distribution import KeySet
from comarca.plans.star import (
    DIMENSIONS,
    FACTS,
    SPECS_BY_NAME,
    STAGING_COLUMN_MAP,
    TABLES,
    TableSpec,
    get_column_type,
)
from comarca.plans.warehouse import (
    Warehouse,
    get_findings_table,
    get_loaded_countries,
    refresh_warehouse,
    count_stored_rows,
    validate,
)
from comarca.runtime import checkpoint, run_concurrently
from comarca.sources.datasets import COUNTRY_COL, DATASETS, Tables

_TABLE = [COUNTRY_COL, "table_name"]
_CHANGES = {
    "added_rows": "before IS NULL",
    "removed_rows": "after IS NULL",
    "changed_rows": "before != after",
}


def _build_diff_rows(spec: TableSpec, rows: DataFrame, side: str) -> DataFrame:
    """Select each row's key and a struct of its values named `side`. Doubles become strings so -0.0 differs from 0.0."""
    value_exprs = (
        f"string({name}) AS {name}" if get_column_type(name) == DoubleType() else name
        for name in spec.values
    )
    return rows.selectExpr(
        *spec.full_key,
        f"struct({', '.join(value_exprs) or 'true AS stored'}) AS {side}",
    )


def _changes(spec: TableSpec, before: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per table key with its country and a flag for each change type in `_CHANGES`."""
    joined_df = before.join(
        _build_diff_rows(spec, stored, "after"), list(spec.full_key), "full"
    )
    return joined_df.selectExpr(
        COUNTRY_COL, *(f"{condition} AS {name}" for name, condition in _CHANGES.items())
    )


def _materialize_load_columns(dataset: str, rows: DataFrame) -> DataFrame:
    """Checkpoint the dataset columns that the load needs, to avoid re-parsing the CSV on every scan."""
    required_cols = {
        STAGING_COLUMN_MAP.get(name, name)
        for spec in TABLES
        if dataset in spec.sources
        for name in spec.columns
    }
    return checkpoint(
        rows.select(
            *(
                name
                for name in rows.columns
                if name in {*required_cols, "file_name", "line_no"}
            )
        )
    )


def reload_with_diff(staged: Tables, warehouse: Warehouse) -> DataFrame:
    """Refresh from `staged` and return before, after, added, removed and changed row counts per country and table.

    A country that appeared in an earlier load but is absent from this one gets the status 'not_delivered'.
    """
    snapshots: dict[str, DataFrame] = {}

    def snapshot_existing_rows(countries: KeySet) -> None:
        existing_tables = warehouse.read(countries)
        snapshot_tasks = (
            partial(
                checkpoint, _build_diff_rows(spec, existing_tables[spec.name], "before")
            )
            for spec in TABLES
        )
        snapshots.update(
            zip(SPECS_BY_NAME, run_concurrently(warehouse.spark, snapshot_tasks))
        )

    materialized_dfs = run_concurrently(
        warehouse.spark,
        (
            partial(_materialize_load_columns, dataset, staged[dataset])
            for dataset in DATASETS
        ),
    )
    findings = refresh_warehouse(
        dict(zip(DATASETS, materialized_dfs)),
        warehouse,
        before_writes=snapshot_existing_rows,
    )
    statuses = findings.select(*_TABLE, "status")
    refreshed_tables = warehouse.read(KeySet(get_loaded_countries(findings)))
    diffs = {
        name: _changes(SPECS_BY_NAME[name], snapshots[name], df)
        for name, df in refreshed_tables.items()
    }
    change_counts = (
        union_with_source(diffs, "table_name")
        .groupBy(*_TABLE)
        .agg(*(F.count_if(flag).alias(flag) for flag in _CHANGES))
    )
    return (
        get_findings_table(warehouse.lake)
        .read()
        .select(*_TABLE)
        .join(statuses, _TABLE, "left")
        .join(count_stored_rows(warehouse.read()), _TABLE, "left")
        .join(change_counts, _TABLE, "left")
        .fillna(0)
        .selectExpr(
            *_TABLE,
            "coalesce(status, 'not_delivered') AS status",
            "stored_rows - added_rows + removed_rows AS rows_before",
            "stored_rows AS rows_after",
            *_CHANGES,
        )
    )


def _find_key_conflicts(
    spec: TableSpec, incoming: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the country of each incoming row whose key already exists in `stored`."""
    # Force a sort-merge join: sorted keys compress so well that Spark would try to broadcast millions of them.
    return incoming.join(stored.hint("merge"), list(spec.full_key), "left_semi").select(
        COUNTRY_COL
    )


def append_all_tables(staged: Tables, warehouse: Warehouse) -> DataFrame:
    """Append each country's delivery to all ten tables, unless it has a key conflict or fails validation.

    Returns the `status` and the existing, incoming, conflicting and final row counts per country and table.
    """
    _, (_, _, findings, incoming_tables) = run_concurrently(
        warehouse.spark, [warehouse.create, partial(validate, staged)]
    )
    delivered_countries = KeySet(findings.select(COUNTRY_COL))
    existing_tables = warehouse.read(delivered_countries)
    conflicts = union_with_source(
        {
            name: _find_key_conflicts(
                SPECS_BY_NAME[name], incoming_tables[name], existing_tables[name]
            )
            for name in SPECS_BY_NAME
        },
        "table_name",
    )
    status_expr = f"""
        CASE WHEN status = 'missing_input' THEN status
             WHEN sum(count) OVER (PARTITION BY {COUNTRY_COL}) > 0 THEN 'clash'
             WHEN status = 'refused' THEN status ELSE 'appended' END AS status"""
    statuses = checkpoint(
        findings.join(count_stored_rows(existing_tables), _TABLE, "left")
        .join(conflicts.groupBy(*_TABLE).count(), _TABLE, "left")
        .selectExpr(
            *_TABLE,
            status_expr,
            "stored_rows existing_rows",
            "row_count offered_rows",
            "count clashing_rows",
        )
    )
    accepted_countries = KeySet(
        statuses.filter("status = 'appended'").select(COUNTRY_COL)
    )
    _append_or_rollback(
        {name: accepted_countries.restrict(df) for name, df in incoming_tables.items()},
        warehouse,
    )
    stored_counts = count_stored_rows(warehouse.read(delivered_countries)).drop(
        "control_total"
    )
    return statuses.join(stored_counts, _TABLE, "left").fillna(0)


def _append_or_rollback(tables: Tables, warehouse: Warehouse) -> None:
    """Append to every table. All keys are new, so deleting them after a failed write is a complete rollback."""
    try:
        for specs in (DIMENSIONS, FACTS):
            run_concurrently(
                warehouse.spark,
                (partial(warehouse.append, spec, tables[spec.name]) for spec in specs),
            )
    except Exception:
        for name, spec in reversed(SPECS_BY_NAME.items()):
            warehouse.replace(
                spec, tables[name].limit(0), KeySet(tables[name].select(*spec.full_key))
            )
        raise
