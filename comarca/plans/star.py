"""Star schema definition: seven dimensions and three facts, built from the staged datasets.

Every table's key is prefixed with `country_id`, because codes are only unique within a country.
"""

import logging
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from comarca.operators.cleaning import cast_columns, drop_incomplete, union_by_name
from comarca.operators.dedupe import deduplicate_with_position, keep_first, max_per_key
from comarca.operators.distribution import lookup_join
from comarca.runtime import checkpoint_as_parquet
from comarca.sources.datasets import COUNTRY_COL, LazyTables, Tables

logger = logging.getLogger(__name__)

AUTONOMY_KEY = (COUNTRY_COL, "codauto")
PROVINCE_KEY = (COUNTRY_COL, "cpro")
PROVINCE_YEAR_KEY = (*PROVINCE_KEY, "ref_year")
MUNICIPALITY_KEY_COLUMNS = (*PROVINCE_KEY, "mun_number")
POPULATION_MEASURES = ("population_total", "male_total", "female_total")

# Subtotal labels that the source data publishes alongside regular dimension members.
ALL_SEXES = "Total"
ALL_SECTORS = "Total"
ALL_CAUSES = "001-099"
# Maps each sex label in the deaths data to the corresponding population column.
POPULATION_COLUMN_BY_SEX = {
    ALL_SEXES: "population_total",
    "Hombres": "male_total",
    "Mujeres": "female_total",
}

# Maximum length of each text column. All other columns except `total_value` hold 32-bit integers.
MAX_TEXT_LENGTHS = {
    "codauto_name": 200,
    "cpro_name": 200,
    "mun_name": 200,
    "sex": 50,
    "death_cause_code": 200,
    "death_cause_name": 300,
    "economic_sector": 200,
}
# Maps warehouse column names to staging column names, where they differ.
STAGING_COLUMN_MAP = {
    "total_deaths": "total",
    "total_value": "total",
    "population_total": "population",
    "male_total": "male",
    "female_total": "female",
}


def get_column_type(name: str) -> DataType:
    """Return a warehouse column's type. Integers use LongType so that validation can detect 32-bit overflow."""
    if name in MAX_TEXT_LENGTHS:
        return StringType()
    return DoubleType() if name == "total_value" else LongType()


class DuplicateKeyPolicy(Enum):
    """Strategy for handling staged rows with duplicate keys."""

    KEEP = auto()
    DISTINCT = auto()
    FIRST = auto()
    MAXIMA = auto()


@dataclass(frozen=True)
class TableSpec:
    """Definition of a warehouse table. Foreign keys to its `parents` use the same column names as the parent's key."""

    name: str
    sources: tuple[str, ...]
    key: tuple[str, ...]
    values: tuple[str, ...] = ()
    repeats: DuplicateKeyPolicy = DuplicateKeyPolicy.DISTINCT
    parents: tuple["TableSpec", ...] = ()

    @property
    def full_key(self) -> tuple[str, ...]:
        return (COUNTRY_COL, *self.key)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.full_key, *self.values)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, get_column_type(name)) for name in self.columns]
        )

    @property
    def numbers(self) -> tuple[str, ...]:
        """Required numeric columns. Staged rows with a null in any of them are dropped; null text loads as ''."""
        return tuple(name for name in self.columns if name not in MAX_TEXT_LENGTHS)

    @property
    def built_unique(self) -> bool:
        """Whether the build deduplicates on the key, which guarantees that the key is unique."""
        return self.repeats in (
            DuplicateKeyPolicy.FIRST,
            DuplicateKeyPolicy.MAXIMA,
        ) or (self.repeats is DuplicateKeyPolicy.DISTINCT and not self.values)

    def built_within(self, parent: "TableSpec") -> bool:
        """Return whether every staged row loaded into this table is also loaded into `parent`, ruling out orphans."""
        return set(self.sources) <= set(parent.sources) and set(parent.numbers) <= set(
            self.numbers
        )


DIM_AUTONOMY = TableSpec(
    "dim_autonomy", ("geography",), key=("codauto",), values=("codauto_name",)
)
DIM_PROVINCE = TableSpec(
    "dim_province",
    ("geography",),
    key=("cpro",),
    values=("codauto", "cpro_name"),
    repeats=DuplicateKeyPolicy.FIRST,
    parents=(DIM_AUTONOMY,),
)
DIM_TIME = TableSpec("dim_time", ("population", "sector", "deaths"), key=("ref_year",))
DIM_SEX = TableSpec("dim_sex", ("deaths",), key=("sex",))
DIM_DEATH_CAUSE = TableSpec(
    "dim_death_cause",
    ("deaths",),
    key=("death_cause_code",),
    values=("death_cause_name",),
    repeats=DuplicateKeyPolicy.FIRST,
)
DIM_ECONOMIC_SECTOR = TableSpec(
    "dim_economic_sector", ("sector",), key=("economic_sector",)
)
DIM_MUNICIPALITY = TableSpec(
    "dim_municipality",
    ("population",),
    key=("cpro", "mun_number"),
    values=("mun_name",),
    repeats=DuplicateKeyPolicy.FIRST,
    parents=(DIM_PROVINCE,),
)
FACT_DEATHS = TableSpec(
    "fact_deaths",
    ("deaths",),
    key=("cpro", "ref_year", "sex", "death_cause_code"),
    values=("total_deaths",),
    repeats=DuplicateKeyPolicy.KEEP,
    parents=(DIM_PROVINCE, DIM_TIME, DIM_SEX, DIM_DEATH_CAUSE),
)
FACT_SECTOR = TableSpec(
    "fact_economic_sector",
    ("sector",),
    key=("cpro", "ref_year", "economic_sector"),
    values=("total_value",),
    repeats=DuplicateKeyPolicy.KEEP,
    parents=(DIM_PROVINCE, DIM_TIME, DIM_ECONOMIC_SECTOR),
)
FACT_POPULATION = TableSpec(
    "fact_population_municipality",
    ("population",),
    key=("cpro", "mun_number", "ref_year"),
    values=POPULATION_MEASURES,
    repeats=DuplicateKeyPolicy.MAXIMA,
    parents=(DIM_MUNICIPALITY, DIM_TIME),
)

# Listed in dependency order: parent tables before child tables.
DIMENSIONS = (
    DIM_AUTONOMY,
    DIM_PROVINCE,
    DIM_TIME,
    DIM_SEX,
    DIM_DEATH_CAUSE,
    DIM_ECONOMIC_SECTOR,
    DIM_MUNICIPALITY,
)
FACTS = (FACT_DEATHS, FACT_SECTOR, FACT_POPULATION)
TABLES = DIMENSIONS + FACTS
SPECS_BY_NAME = {spec.name: spec for spec in TABLES}


def build_star(staged: Tables) -> Tables:
    """Return the ten tables by name as lazy plans over the staged datasets. Nothing is validated or computed yet."""
    return LazyTables(lambda name: build_table(SPECS_BY_NAME[name], staged))


def build_table(spec: TableSpec, staged: Tables) -> DataFrame:
    """Build a dimension or fact table from its complete staged rows, applying its duplicate key policy."""
    df = union_by_name(complete_rows(spec, staged[source]) for source in spec.sources)
    match spec.repeats:
        case DuplicateKeyPolicy.DISTINCT:
            return df.distinct()
        case DuplicateKeyPolicy.FIRST:
            order_columns = _get_source_order_columns(df)
            # Aggregating strings forces a sort, and the same name appears in every year. Deduplicating
            # first greatly reduces the sort input, unless each year comes from a separate file.
            return keep_first(
                (
                    df
                    if "file_name" in order_columns
                    else deduplicate_with_position(df, "line_no")
                ),
                spec.full_key,
                order_columns,
            )
        case DuplicateKeyPolicy.MAXIMA:
            return max_per_key(df, spec.full_key)
    return df


def select_warehouse_columns(
    staged_df: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Select the staging columns that map to `columns`, aliased to their warehouse names."""
    return staged_df.selectExpr(
        *(f"{STAGING_COLUMN_MAP.get(name, name)} AS {name}" for name in columns)
    )


def cast_to_warehouse_types(
    staged_df: DataFrame, columns: tuple[str, ...], *passthrough_columns: str
) -> DataFrame:
    """Select and cast the given warehouse columns. Unparseable values become null. Supports streaming DataFrames."""
    return cast_columns(
        select_warehouse_columns(staged_df, columns + passthrough_columns),
        {name: get_column_type(name) for name in columns},
    )


def complete_rows(spec: TableSpec, staged_df: DataFrame) -> DataFrame:
    """Return the staged rows that have a value in every required column, before deduplication."""
    order_columns = (
        _get_source_order_columns(staged_df)
        if spec.repeats is DuplicateKeyPolicy.FIRST
        else []
    )
    return drop_incomplete(
        cast_to_warehouse_types(staged_df, spec.columns, *order_columns), spec.numbers
    )


def _get_source_order_columns(df: DataFrame) -> list[str]:
    return [name for name in ("file_name", "line_no") if name in df.columns]


def build_population_with_counts(staged_population: DataFrame) -> DataFrame:
    """Build the population fact with `source_rows`, the number of staged rows aggregated into each row."""
    complete_df = complete_rows(FACT_POPULATION, staged_population)
    return max_per_key(
        complete_df, FACT_POPULATION.full_key, F.expr("count(*) AS source_rows")
    )


def materialize_population_fact(staged_population: DataFrame) -> DataFrame:
    """Materialize the population fact and log the number of duplicate staged rows merged, if any."""
    observation = Observation()
    observed_df = build_population_with_counts(staged_population).observe(
        observation, F.expr("sum(source_rows - 1) AS surplus")
    )
    fact_df = checkpoint_as_parquet(observed_df.drop("source_rows"))
    if duplicate_count := observation.get["surplus"]:
        logger.warning(
            "%d surplus population rows repeat a key; each measure keeps its maximum",
            duplicate_count,
        )
    return fact_df


def with_province(fact_df: DataFrame, star: Tables, *columns: str) -> DataFrame:
    """Add `codauto` and any extra `columns` from the province dimension. Rows with no matching province are dropped."""
    return lookup_join(
        fact_df,
        star[DIM_PROVINCE.name].select(*PROVINCE_KEY, "codauto", *columns),
        PROVINCE_KEY,
    )


def with_autonomy_name(df: DataFrame, star: Tables) -> DataFrame:
    """Add `codauto_name`. If an autonomy has several names, the minimum is used to avoid join fan-out."""
    names_df = (
        star[DIM_AUTONOMY.name]
        .groupBy(*AUTONOMY_KEY)
        .agg(F.expr("min(codauto_name) AS codauto_name"))
    )
    return lookup_join(df, names_df, AUTONOMY_KEY)


def with_cause_name(df: DataFrame, star: Tables) -> DataFrame:
    """Add `death_cause_name` from the death cause dimension."""
    return lookup_join(df, star[DIM_DEATH_CAUSE.name], DIM_DEATH_CAUSE.full_key)
