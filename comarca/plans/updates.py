"""Incrementally apply new and corrected population records to the stored fact table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.cleaning import is_complete, union_by_name
from comarca.operators.dedupe import keep_latest, max_per_key, sum_columns
from comarca.operators.distribution import KeySet, lookup_join
from comarca.plans.lake import Lake
from comarca.plans.star import (
    DIM_MUNICIPALITY,
    DIM_TIME,
    FACT_POPULATION,
    MUNICIPALITY_KEY_COLUMNS,
    PROVINCE_YEAR_KEY,
    POPULATION_MEASURES,
    build_table,
    build_population_with_counts,
)
from comarca.plans.warehouse import Warehouse
from comarca.runtime import checkpoint, run_concurrently
from comarca.sources.datasets import COUNTRY_COL, SCHEMAS
from comarca.sources.tables import StoredTable

MERGE_KEY = FACT_POPULATION.full_key
QUARANTINE_SCHEMA = f"{SCHEMAS['population_updates']}, reason string"
# When updates share a merge key, the one that sorts highest on these columns takes precedence.
PRECEDENCE_COLUMNS = ("published_at", "update_id")

_OUTCOME_SQL = f"""
    CASE WHEN update_id IS NULL OR loaded = struct({", ".join(POPULATION_MEASURES)}) THEN 'unchanged'
         WHEN loaded IS NULL THEN 'inserted' ELSE 'updated' END"""


def get_quarantine_table(lake: Lake) -> StoredTable:
    """Return the table of rejected updates and their rejection reasons."""
    return lake.table("quarantine/updates", QUARANTINE_SCHEMA)


def validate_updates(
    updates_df: DataFrame, municipalities_df: DataFrame, *extra_required_columns: str
) -> DataFrame:
    """Add a `reason` column with each update's rejection reason, or null if the update is valid."""
    lookup_df = municipalities_df.selectExpr(*MUNICIPALITY_KEY_COLUMNS, "true AS known")
    reason = F.when(
        ~is_complete([*MERGE_KEY, *POPULATION_MEASURES, *extra_required_columns]),
        "incomplete",
    )
    reason = reason.when(F.isnull("known"), "unknown municipality")
    return lookup_join(updates_df, lookup_df, MUNICIPALITY_KEY_COLUMNS, "left").select(
        *updates_df.columns, reason.alias("reason")
    )


def _quarantine_invalid_updates(screened: DataFrame, lake: Lake) -> None:
    """Write invalid updates to quarantine. A resubmitted update replaces its previous entry."""
    get_quarantine_table(lake).replace(
        screened.filter("reason IS NOT NULL"), KeySet(screened.select("update_id"))
    )


def _filter_full_year_updates(updates_df: DataFrame) -> DataFrame:
    return updates_df.filter("update_kind = 'year'")


def append_deliveries(
    warehouse: Warehouse, updates_df: DataFrame, municipalities_df: DataFrame
) -> DataFrame:
    """Append full-year updates. All of a country's rows are rejected if any has an existing key or unknown municipality.

    Returns one row per country in the batch, with its `status` and counts of existing, incoming, conflicting,
    orphan and final stored rows.
    """
    fact_table = warehouse.table(FACT_POPULATION)
    complete_df = _filter_full_year_updates(updates_df).filter(
        is_complete([*MERGE_KEY, *POPULATION_MEASURES])
    )
    batch_df = checkpoint(
        max_per_key(complete_df.select(*MERGE_KEY, *POPULATION_MEASURES), MERGE_KEY)
    )
    batch_years = KeySet(checkpoint(batch_df.select(*DIM_TIME.full_key).distinct()))
    batch_countries = batch_years.select([COUNTRY_COL])
    dfs_by_metric = {
        "existing_rows": fact_table.read(batch_countries),
        "offered_rows": batch_df,
        # Key conflicts can only occur in the batch's years, so exclude other stored rows from the join.
        "clashing_rows": fact_table.read(batch_years).join(
            batch_df, list(MERGE_KEY), "left_semi"
        ),
        "orphan_rows": batch_df.join(
            municipalities_df, list(MUNICIPALITY_KEY_COLUMNS), "left_anti"
        ),
    }
    status_expr = "IF(clashing_rows + orphan_rows > 0, 'refused', 'appended') AS status"
    by_country = union_by_name(
        df.selectExpr(COUNTRY_COL, f"1 AS {name}") for name, df in dfs_by_metric.items()
    ).groupBy(COUNTRY_COL)
    counts_df = by_country.agg(*(F.count(name).alias(name) for name in dfs_by_metric))
    status_df = checkpoint(
        counts_df.selectExpr(COUNTRY_COL, status_expr, *dfs_by_metric)
    )

    accepted_df = KeySet(
        status_df.filter("status = 'appended'").select(COUNTRY_COL)
    ).restrict(batch_df)
    warehouse.add_members(DIM_TIME, accepted_df)
    warehouse.append(FACT_POPULATION, accepted_df)
    stored_counts_df = (
        fact_table.read(batch_countries)
        .groupBy(COUNTRY_COL)
        .agg(F.expr("count(*) AS stored_rows"))
    )
    return status_df.join(stored_counts_df, COUNTRY_COL, "left").fillna(0)


def overwrite_years(
    warehouse: Warehouse, updates_df: DataFrame, municipalities_df: DataFrame
) -> DataFrame:
    """Overwrite each country-year that has valid full-year updates, leaving all others unchanged.

    Returns the full fact table, with `replaced` set to true for the overwritten years.
    """
    screened = checkpoint(
        validate_updates(_filter_full_year_updates(updates_df), municipalities_df)
    )
    batch_df = checkpoint(
        max_per_key(
            screened.filter("reason IS NULL").select(*MERGE_KEY, *POPULATION_MEASURES),
            MERGE_KEY,
        )
    )
    years_df = batch_df.select(*DIM_TIME.full_key).distinct()
    warehouse.add_members(DIM_TIME, years_df)
    write_tasks = [partial(warehouse.replace_population_years, batch_df, years_df)]
    run_concurrently(
        warehouse.spark,
        [*write_tasks, partial(_quarantine_invalid_updates, screened, warehouse.lake)],
    )
    fact_df = warehouse.table(FACT_POPULATION).read()
    flagged_df = lookup_join(
        fact_df, years_df.selectExpr("*", "true AS replaced"), DIM_TIME.full_key, "left"
    )
    return flagged_df.selectExpr(
        *MERGE_KEY, *POPULATION_MEASURES, "replaced IS NOT NULL AS replaced"
    )


def get_latest_updates(screened: DataFrame) -> DataFrame:
    """Return the latest valid update for each merge key, ordered by PRECEDENCE_COLUMNS."""
    return keep_latest(
        screened.filter("reason IS NULL").select(
            *MERGE_KEY, *POPULATION_MEASURES, *PRECEDENCE_COLUMNS
        ),
        MERGE_KEY,
        PRECEDENCE_COLUMNS,
    )


def upsert_corrections(warehouse: Warehouse, latest_updates_df: DataFrame) -> None:
    """Upsert corrections into the fact table. A corrected row is only overwritten by a newer correction.

    This makes the merge idempotent and independent of batch order.
    """
    assignments = {
        name: f"offer.{name}" for name in (*PRECEDENCE_COLUMNS, *POPULATION_MEASURES)
    }
    source_df = latest_updates_df.select(
        *MERGE_KEY, F.struct(*assignments).alias("offer")
    )
    assignments["loaded"] = (
        f"IF(update_id IS NULL AND population_total IS NOT NULL, struct({', '.join(POPULATION_MEASURES)}), loaded)"
    )
    is_newer = "update_id IS NULL OR (offer.published_at, offer.update_id) > (published_at, update_id)"
    warehouse.add_members(DIM_TIME, latest_updates_df)
    warehouse.merge_population(source_df, is_newer, assignments)


def merge_staged_rows(
    warehouse: Warehouse, staged_population: DataFrame, batch_id: int
) -> None:
    """Merge a batch of staged rows into the fact table, keeping each measure's maximum. Idempotent per `batch_id`.

    Corrections are preserved: for corrected rows, the maximum is applied to the pre-correction values in `loaded`.
    """
    batch_df = build_population_with_counts(staged_population)
    assignments = {
        name: f"nvl2(update_id, {name}, greatest({name}, offer.{name}))"
        for name in POPULATION_MEASURES
    }
    uncorrected_fields = ", ".join(
        f"greatest(loaded.{name}, offer.{name}) AS {name}"
        for name in POPULATION_MEASURES
    )
    was_loaded = (
        "nvl2(update_id, loaded.population_total, population_total) IS NOT NULL"
    )
    assignments |= {
        "loaded": f"nvl2(update_id, struct({uncorrected_fields}), NULL)",
        "source_rows": f"coalesce(source_rows, int({was_loaded})) + offer.source_rows",
        "batch_id": f"{batch_id}L",
    }
    warehouse.add_members(
        DIM_MUNICIPALITY,
        build_table(DIM_MUNICIPALITY, {"population": staged_population}),
    )
    warehouse.add_members(DIM_TIME, batch_df)
    source_df = batch_df.select(
        *MERGE_KEY, F.struct(*POPULATION_MEASURES, "source_rows").alias("offer")
    )
    warehouse.merge_population(
        source_df, f"batch_id IS NULL OR batch_id < {batch_id}", assignments
    )


def apply_corrections(
    warehouse: Warehouse, updates_df: DataFrame, municipalities_df: DataFrame
) -> None:
    """Upsert valid updates into the fact table and quarantine the invalid ones."""
    screened = checkpoint(
        validate_updates(updates_df, municipalities_df, "published_at")
    )
    write_tasks = [
        lambda: upsert_corrections(warehouse, get_latest_updates(screened)),
        lambda: _quarantine_invalid_updates(screened, warehouse.lake),
    ]
    run_concurrently(warehouse.spark, write_tasks)


def read_fact_with_outcomes(warehouse: Warehouse) -> DataFrame:
    """Read the fact table with each row's `update_id` and its `outcome` relative to the originally loaded values."""
    return (
        warehouse.tracked_population()
        .read()
        .selectExpr(
            *MERGE_KEY, *POPULATION_MEASURES, f"{_OUTCOME_SQL} AS outcome", "update_id"
        )
    )


def get_province_totals_table(lake: Lake) -> StoredTable:
    """Return the table of population totals per province and year, including the effect of corrections since the load."""
    schema = """
        country_id long, cpro long, ref_year long, municipalities long, population_total long, male_total long,
        female_total long, previous_total long, changed_rows long"""
    return lake.table("reports/province_totals", schema, partition_by=("ref_year",))


def refresh_province_totals(warehouse: Warehouse) -> None:
    """Recompute totals for the province-years changed by any job since the last refresh. The first run computes all."""
    totals_table = get_province_totals_table(warehouse.lake)
    change_log = warehouse.changes()
    changed_keys = (
        KeySet(checkpoint(change_log.read().distinct()))
        if totals_table.exists() and change_log.exists()
        else None
    )
    # The changed keys include country and year, so the partitions need no separate pre-filter on those columns.
    fact_df = warehouse.tracked_population().layout().read(changed_keys)
    fact_df = changed_keys.restrict(fact_df) if changed_keys else fact_df
    totals_df = fact_df.groupBy(*PROVINCE_YEAR_KEY).agg(
        F.expr("count(*) AS municipalities"),
        *sum_columns(*POPULATION_MEASURES),
        F.expr(
            "sum(nvl2(update_id, loaded.population_total, population_total)) AS previous_total"
        ),
        F.expr(f"count_if({_OUTCOME_SQL} != 'unchanged') AS changed_rows"),
    )
    totals_table.replace(totals_df, changed_keys)
    change_log.replace(change_log.read().limit(0))
