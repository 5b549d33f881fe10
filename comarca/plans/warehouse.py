"""Parquet-backed warehouse tables and their full refresh, which validates all data and then overwrites by country."""

import dataclasses
from collections.abc import Callable, Mapping
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.cleaning import union_by_name, union_with_source
from comarca.operators.dedupe import deduplicate_with_position
from comarca.operators.distribution import KeySet, lookup_join
from comarca.plans import star, validation
from comarca.plans.lake import Lake
from comarca.plans.star import (
    DIMENSIONS,
    FACT_POPULATION,
    FACTS,
    SPECS_BY_NAME,
    TABLES,
    DuplicateKeyPolicy,
    TableSpec,
)
from comarca.runtime import checkpoint, run_concurrently
from comarca.sources import filesystem
from comarca.sources.country_tables import GROUP, with_bucket
from comarca.sources.datasets import COUNTRY_COL, DATASETS, Tables
from comarca.sources.tables import StoredTable

# The other tables have only a few dozen rows per country, too few to partition. The population fact is also
# partitioned by year, so that a correction rewrites at most one year of one country or bucket of countries.
PARTITION_COLUMNS = {
    star.DIM_MUNICIPALITY: (COUNTRY_COL,),
    star.FACT_DEATHS: (COUNTRY_COL,),
    star.FACT_SECTOR: (COUNTRY_COL,),
    FACT_POPULATION: (COUNTRY_COL, "ref_year"),
}
PARTITIONS_PER_STATEMENT = 1_000
# Metadata stored on merged population rows: the latest applied correction, the pre-correction totals, the number
# of staged source rows, and the last batch ID. These columns read as null from Parquet files that lack them, and
# are hidden from readers of the plain fact table.
TRACKING_COLUMNS = """
    published_at timestamp_ntz, update_id long,
    loaded struct<population_total: long, male_total: long, female_total: long>, source_rows long, batch_id long"""
# The measure summed as a control total for each fact, to verify that a load is complete.
CONTROL_MEASURES = {
    star.FACT_DEATHS.name: "total_deaths",
    FACT_POPULATION.name: "population_total",
}


class LoadStopped(RuntimeError):
    """Raised when a load is stopped on request before all tables are written."""


class Warehouse:
    """The ten warehouse tables, stored in a lake and registered in the catalog under the lake's namespace.

    If `regroup` is False, tables partitioned by country keep that layout regardless of the number of countries.
    """

    def __init__(self, lake: Lake, *, regroup: bool = True) -> None:
        self.lake = lake
        self.spark = lake.spark
        self.regroup = regroup

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the StoredTable that defines a table's location and storage layout."""
        layout_options = {
            "partition_by": PARTITION_COLUMNS.get(spec, ()),
            "sort_by": spec.full_key,
        }
        layout_options["cluster_depth"] = None if self.regroup else 1
        table = self.lake.country_table(
            f"warehouse/{spec.name}", spec.schema, self.regroup, **layout_options
        )
        return (
            dataclasses.replace(table, hidden_columns=TRACKING_COLUMNS)
            if spec is FACT_POPULATION
            else table
        )

    def changes(self) -> StoredTable:
        """Return the change log of province-years whose population has changed since the last totals refresh.

        The first refresh creates this table. After that, every write to the fact table is logged here beforehand.
        """
        return self.lake.table(
            "population_changes", "country_id long, cpro long, ref_year long"
        )

    def read(self, countries: KeySet | None = None) -> Tables:
        """Read the current contents of all ten tables, optionally filtered to `countries`."""

        def read_table(spec: TableSpec) -> DataFrame:
            df = self.table(spec).read(countries)
            return (
                countries.restrict(df)
                if countries and spec not in PARTITION_COLUMNS
                else df
            )

        return dict(
            zip(
                SPECS_BY_NAME,
                run_concurrently(
                    self.spark, (partial(read_table, spec) for spec in TABLES)
                ),
            )
        )

    def create(self) -> None:
        """Create the namespace and its tables, with explicit schemas, if they do not exist."""
        namespace = self.lake.namespace
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{namespace}` {self._located(self.lake.path('warehouse'))}"
        )
        for spec in TABLES:
            self._create_table(spec)

    def replace(self, spec: TableSpec, df: DataFrame, scope: KeySet) -> None:
        """Replace all of a table's rows in `scope` with `df`."""
        self._note_changes(spec, df, scope)
        self.table(spec).replace(df, scope)
        self._announce(
            spec,
            (
                scope.keys
                if tuple(scope.keys.columns) == PARTITION_COLUMNS.get(spec)
                else df
            ),
        )

    def replace_population_years(self, df: DataFrame, years_df: DataFrame) -> None:
        """Overwrite the country-years in `years_df` with `df`, which must contain exactly those country-years.

        No year ends up empty, so unlike `replace` this does not need to scan partitions for stale files.
        """

        def replace_years(existing_df: DataFrame) -> DataFrame:
            return union_by_name(
                [lookup_join(existing_df, years_df, years_df.columns, "left_anti"), df]
            )

        self._note_changes(FACT_POPULATION, df, KeySet(years_df))
        fact_table = self.table(FACT_POPULATION)
        layout = fact_table.layout_for(KeySet(years_df))
        if GROUP in layout.partition_by:
            fact_table.rewrite(years_df, replace_years)
        else:
            layout.replace_partitions(df)
        self._announce(FACT_POPULATION, years_df)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append `df` to a table."""
        self._note_changes(spec, df)
        self.table(spec).append(df)
        self._announce(spec, df)

    def tracked_population(self) -> StoredTable:
        """Return the population fact table including its TRACKING_COLUMNS."""
        return self.table(FACT_POPULATION).with_columns(TRACKING_COLUMNS)

    def merge_population(
        self, source_df: DataFrame, condition: str, assignments: Mapping[str, str]
    ) -> None:
        """Upsert `source_df` into the population fact, rewriting the affected country-years.

        Each source row holds the merge key and an `offer` struct. Where `condition` is true, the existing or new
        row's columns are set to the SQL expressions in `assignments`.
        """
        fact_table = self.tracked_population()
        source_df = checkpoint(source_df)
        years_df = checkpoint(source_df.select(*fact_table.partition_by).distinct())
        should_update = f"offer IS NOT NULL AND ({condition})"
        update_exprs = {
            name: F.expr(f"IF({should_update}, {value}, {name})")
            for name, value in assignments.items()
        }
        self._note_changes(FACT_POPULATION, source_df)
        fact_table.merge(
            source_df, FACT_POPULATION.full_key, KeySet(years_df), update_exprs
        )
        self._announce(FACT_POPULATION, years_df)

    def add_members(self, dimension: TableSpec, df: DataFrame) -> None:
        """Insert the rows of `df` whose keys are missing from a dimension. No-op if the table does not exist."""
        if self.table(dimension).exists():
            existing_df = self.table(dimension).read(KeySet(df.select(COUNTRY_COL)))
            incoming_df = df.select(*dimension.columns).distinct()
            self.append(
                dimension,
                checkpoint(
                    incoming_df.join(existing_df, list(dimension.full_key), "left_anti")
                ),
            )

    def _note_changes(
        self, spec: TableSpec, df: DataFrame, overwrite_scope: KeySet | None = None
    ) -> None:
        if spec is FACT_POPULATION and self.changes().exists():
            affected_dfs = (
                [df, self.table(spec).read(overwrite_scope)]
                if overwrite_scope
                else [df]
            )
            self.changes().append(
                union_by_name(
                    affected_df.select(*star.PROVINCE_YEAR_KEY)
                    for affected_df in affected_dfs
                ).distinct()
            )

    def _announce(self, spec: TableSpec, df: DataFrame) -> None:
        """Register new partitions and refresh the catalog table after writing `df`.

        Bucketed layouts have few partitions, so listing them is cheaper than recomputing `df`. For other layouts,
        the partitions are derived from `df` without a listing.
        """
        table_name = f"`{self.lake.namespace}`.{spec.name}"
        if not self.spark.catalog.tableExists(table_name):
            return
        partition_columns = self._layout(spec).partition_by
        layout_changed = (
            GROUP in partition_columns
            and GROUP not in self.spark.table(table_name).columns
        )
        # Dropping an external table removes only its catalog entry, not its data files.
        if (
            layout_changed
            and self.spark.catalog.getTable(table_name).tableType == "EXTERNAL"
        ):
            self.spark.sql(f"DROP TABLE {table_name}")
            self._create_table(spec)
        elif GROUP in partition_columns and not layout_changed:
            self.spark.catalog.recoverPartitions(table_name)
        elif partition_columns:
            partition_template = f"PARTITION ({', '.join(f'{column} = %d' for column in partition_columns)})"
            partitions_df = (
                with_bucket(df)
                .select(*partition_columns)
                .distinct()
                .select(F.format_string(partition_template, *partition_columns))
            )
            for batch in batched(
                partitions_df.toLocalIterator(), PARTITIONS_PER_STATEMENT
            ):
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(row[0] for row in batch)}"
                )
        self.spark.catalog.refreshTable(table_name)

    def _layout(self, spec: TableSpec) -> StoredTable:
        return (
            self.table(spec).layout() if spec in PARTITION_COLUMNS else self.table(spec)
        )

    def _create_table(self, spec: TableSpec) -> None:
        table_name = f"`{self.lake.namespace}`.{spec.name}"
        table = self._layout(spec)
        if self.spark.catalog.tableExists(table_name):
            return
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({table.schema.toDDL()}) "
            f"USING parquet {partition_clause} {self._located(table.location)}"
        )
        if GROUP in table.partition_by:
            self.spark.catalog.recoverPartitions(table_name)

    def _located(self, path: str) -> str:
        # Qualify the path, since the catalog would resolve a relative path against its own directory.
        return f"LOCATION {filesystem.qualify_path(self.spark, path)!r}"


class ValidatedStar(NamedTuple):
    """A star schema ready to load. `tables` is `built` filtered to the `countries` that passed validation."""

    tables: Tables
    countries: KeySet
    findings: DataFrame
    built: Tables


def validate(staged: Tables) -> ValidatedStar:
    """Build and validate the ten tables, then filter them to the countries that pass.

    `findings` has one row per table for each country in any staged dataset, with the counts from
    `validation.findings` and a `status` of 'missing_input', 'refused' or 'loaded'.
    """
    spark = staged["population"].sparkSession
    build_tasks = (
        partial(_materialize_if_shuffled, spec, staged) for spec in PARTITION_COLUMNS
    )
    (small_dimensions, completeness_df), *partitioned_dfs = run_concurrently(
        spark, [partial(_build_small_dimensions, staged), *build_tasks]
    )
    built_tables = small_dimensions | {
        spec.name: df for spec, df in zip(PARTITION_COLUMNS, partitioned_dfs)
    }
    findings_df = checkpoint(
        _with_status(validation.findings(built_tables), completeness_df)
    )
    valid_countries = KeySet(checkpoint(get_loaded_countries(findings_df)))
    return ValidatedStar(
        {name: valid_countries.restrict(df) for name, df in built_tables.items()},
        valid_countries,
        findings_df,
        built_tables,
    )


def _build_small_dimensions(staged: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Build the unpartitioned dimensions and check which countries have all datasets, scanning each dataset once."""
    specs = [spec for spec in TABLES if spec not in PARTITION_COLUMNS]
    spark = staged["population"].sparkSession

    def select_and_deduplicate(dataset: str) -> DataFrame:
        needed_columns = {
            "line_no",
            *(
                name
                for spec in specs
                if dataset in spec.sources
                for name in spec.columns
            ),
        }
        df = staged[dataset].select(
            *(name for name in staged[dataset].columns if name in needed_columns)
        )
        return checkpoint(
            deduplicate_with_position(df, "line_no")
            if "line_no" in df.columns
            else df.distinct()
        )

    deduplicated = dict(
        zip(
            DATASETS,
            run_concurrently(
                spark,
                (partial(select_and_deduplicate, dataset) for dataset in DATASETS),
            ),
        )
    )
    dimension_dfs = run_concurrently(
        spark, (partial(_materialize_if_shuffled, spec, deduplicated) for spec in specs)
    )
    return {
        spec.name: df for spec, df in zip(specs, dimension_dfs)
    }, _check_input_completeness(deduplicated)


def _materialize_if_shuffled(spec: TableSpec, staged: Tables) -> DataFrame:
    """Build a table, checkpointing it if it shuffles so that validation and the write reuse the result.

    Tables that only filter their input are just as cheap to read again.
    """
    if spec is FACT_POPULATION:
        return star.materialize_population_fact(staged["population"])
    df = star.build_table(spec, staged)
    return df if spec.repeats is DuplicateKeyPolicy.KEEP else checkpoint(df)


def _check_input_completeness(staged: Tables) -> DataFrame:
    country_datasets_df = union_with_source(
        {dataset: staged[dataset].select(COUNTRY_COL) for dataset in DATASETS},
        "dataset",
    )
    has_all_datasets = " AND ".join(
        f"bool_or(dataset = '{dataset}')" for dataset in DATASETS
    )
    return country_datasets_df.groupBy(COUNTRY_COL).agg(
        F.expr(f"{has_all_datasets} AS complete")
    )


def _with_status(counts_df: DataFrame, completeness_df: DataFrame) -> DataFrame:
    status_expr = f"""
        CASE WHEN NOT complete THEN 'missing_input'
             WHEN sum({" + ".join(validation.FAULTS)}) OVER (PARTITION BY {COUNTRY_COL}) > 0 THEN 'refused'
             ELSE 'loaded' END AS status"""
    return (
        completeness_df.withColumn("table_name", F.explode(F.lit(list(SPECS_BY_NAME))))
        .join(counts_df, [COUNTRY_COL, "table_name"], "left")
        .selectExpr(
            COUNTRY_COL, "table_name", status_expr, "row_count", *validation.FAULTS
        )
        .fillna(0)
    )


def get_findings_table(lake: Lake) -> StoredTable:
    """Return the table of each country's latest validation results."""
    count_columns_ddl = ", ".join(
        f"{name} long" for name in ("row_count", *validation.FAULTS)
    )
    return lake.table(
        "load_findings",
        f"{COUNTRY_COL} long, table_name string, status string, {count_columns_ddl}",
    )


def get_loaded_countries(findings_df: DataFrame) -> DataFrame:
    """Return the countries that passed validation."""
    return findings_df.filter("status = 'loaded'").select(COUNTRY_COL).distinct()


def refresh_warehouse(
    staged: Tables,
    warehouse: Warehouse,
    stop_after: TableSpec | None = None,
    before_writes: Callable[[KeySet], None] | None = None,
) -> DataFrame:
    """Load every country that passes validation, dimensions before facts. Other countries keep their existing data.

    The load is not atomic across tables: an interrupted run leaves a mix of old and new tables, and rerunning
    completes it. `stop_after` simulates an interruption by raising LoadStopped. `before_writes` is called with the
    valid countries before their existing rows are overwritten. Returns the findings from `validate`.
    """
    specs_to_load = (
        TABLES if stop_after is None else TABLES[: TABLES.index(stop_after) + 1]
    )
    _, (tables, countries, findings_df, _) = run_concurrently(
        warehouse.spark, [warehouse.create, partial(validate, staged)]
    )
    if before_writes is not None:
        before_writes(countries)

    def build_write_tasks(specs: tuple[TableSpec, ...]) -> list[partial]:
        return [
            partial(warehouse.replace, spec, tables[spec.name], countries)
            for spec in specs
            if spec in specs_to_load
        ]

    write_findings = partial(
        get_findings_table(warehouse.lake).replace,
        findings_df,
        KeySet(findings_df.select(COUNTRY_COL)),
    )
    run_concurrently(warehouse.spark, [write_findings, *build_write_tasks(DIMENSIONS)])
    run_concurrently(warehouse.spark, build_write_tasks(FACTS))
    if stop_after is not None:
        raise LoadStopped(f"Stopped after {stop_after.name}")
    return findings_df


def count_stored_rows(tables: Tables) -> DataFrame:
    """Return `stored_rows` and `control_total` (the sum of the CONTROL_MEASURES column) per country and table."""
    measure_dfs = {
        name: tables[name].selectExpr(
            COUNTRY_COL, f"bigint({CONTROL_MEASURES.get(name, 'NULL')}) AS measure"
        )
        for name in SPECS_BY_NAME
    }
    by_table = union_with_source(measure_dfs, "table_name").groupBy(
        COUNTRY_COL, "table_name"
    )
    return by_table.agg(
        F.expr("count(*) AS stored_rows"), F.expr("sum(measure) AS control_total")
    )


def build_load_report(findings_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the load status, built row count and currently stored row count per country and table."""
    return findings_df.join(
        count_stored_rows(warehouse.read()), [COUNTRY_COL, "table_name"], "left"
    ).selectExpr(
        COUNTRY_COL,
        "table_name",
        "status",
        "row_count AS built_rows",
        "coalesce(stored_rows, 0) AS stored_rows",
    )
