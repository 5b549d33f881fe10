"""Track municipality name and code changes over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.operators.cleaning import drop_incomplete
from comarca.operators.components import find_component_roots
from comarca.operators.dedupe import keep_first
from comarca.operators.distribution import lookup_join
from comarca.plans.star import (
    MUNICIPALITY_KEY_COLUMNS,
    PROVINCE_KEY,
    cast_to_warehouse_types,
)
from comarca.runtime import checkpoint


def _get_named_rows(staged_population: DataFrame) -> DataFrame:
    key = (*MUNICIPALITY_KEY_COLUMNS, "ref_year")
    return drop_incomplete(
        cast_to_warehouse_types(staged_population, (*key, "mun_name"), "line_no"), key
    ).filter("mun_name != ''")


def build_name_history(staged_population: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of municipality names. Each year uses the name with the lowest `line_no`."""
    year_window = Window.partitionBy(*MUNICIPALITY_KEY_COLUMNS).orderBy("ref_year")
    yearly_names = keep_first(
        _get_named_rows(staged_population),
        [*MUNICIPALITY_KEY_COLUMNS, "ref_year"],
        ["line_no"],
    )
    flagged_names = yearly_names.withColumns(
        {
            "renamed": ~F.lag("mun_name")
            .over(year_window)
            .eqNullSafe(F.col("mun_name")),
            "is_latest": F.isnull(F.lead("ref_year").over(year_window)),
        }
    )
    return (
        flagged_names.withColumn("version_no", F.count_if("renamed").over(year_window))
        .groupBy(*MUNICIPALITY_KEY_COLUMNS, "version_no", "mun_name")
        .agg(
            F.expr("min(ref_year) AS first_year"),
            F.expr("max(ref_year) AS last_year"),
            F.expr("bool_or(is_latest) AS is_latest"),
        )
    )


def _get_code_lifetimes(staged_population: DataFrame) -> DataFrame:
    """Return each code's first and last year and name, consistent with `build_name_history`, in a single shuffle."""
    return (
        _get_named_rows(staged_population)
        .groupBy(*MUNICIPALITY_KEY_COLUMNS)
        .agg(
            F.expr("min(ref_year) AS first_year"),
            F.expr("max(ref_year) AS last_year"),
            F.expr("min_by(mun_name, struct(ref_year, line_no)) AS first_name"),
            F.expr("min_by(mun_name, struct(-ref_year, line_no)) AS last_name"),
        )
    )


def _build_succession_edges(lifetimes: DataFrame) -> DataFrame:
    """Build edges between retired codes and the codes that start under the same name in the following year.

    All codes in such a transition belong to one connected component, so each is linked to the smallest code
    instead of pairwise.
    """
    transition_key = [*PROVINCE_KEY, "mun_name", "ref_year"]
    boundary_events = lifetimes.selectExpr(
        *MUNICIPALITY_KEY_COLUMNS,
        "stack(2, first_name, first_year, true, last_name, last_year + 1, false) AS (mun_name, ref_year, begins)",
    )
    transitions = (
        boundary_events.groupBy(*transition_key)
        .agg(
            F.expr("min(mun_number) AS hub"),
            F.expr("bool_or(begins) AND NOT bool_and(begins) AS handed_over"),
        )
        .filter("handed_over")
    )
    return lookup_join(boundary_events, transitions, transition_key)


def build_lineage(staged_population: DataFrame) -> DataFrame:
    """Assign each code the stable ID, size and year range of its lineage (its connected component of successions)."""
    lifetimes = checkpoint(_get_code_lifetimes(staged_population))
    roots = find_component_roots(
        _build_succession_edges(lifetimes), PROVINCE_KEY, "mun_number", "hub"
    )
    codes = lifetimes.join(
        roots.withColumnRenamed("node", "mun_number"),
        list(MUNICIPALITY_KEY_COLUMNS),
        "left",
    ).selectExpr(
        *MUNICIPALITY_KEY_COLUMNS,
        "coalesce(root, mun_number) AS lineage_number",
        "first_year",
        "last_year",
    )
    lineage_key = [*PROVINCE_KEY, "lineage_number"]
    lineages = codes.groupBy(*lineage_key).agg(
        F.expr("count(*) AS lineage_size"),
        F.expr("min(first_year) AS lineage_from"),
        F.expr("max(last_year) AS lineage_to"),
    )
    return lookup_join(codes, lineages, lineage_key).select(
        *MUNICIPALITY_KEY_COLUMNS,
        "lineage_number",
        "lineage_size",
        "lineage_from",
        "lineage_to",
    )
