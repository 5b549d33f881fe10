"""Detect missing or malformed province names and codes, and recover them from the geography lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.codes import CODE_AND_NAME_PATTERN
from comarca.functions.numbers import parse_count
from comarca.functions.text import is_label, remove_punctuation, strip
from comarca.operators.cleaning import (
    drop_incomplete,
    drop_labels,
    with_columns_evaluated_once,
    union_by_name,
)
from comarca.operators.dedupe import sum_columns
from comarca.operators.distribution import lookup_join
from comarca.operators.fuzzy import match_within_edit_distance
from comarca.operators.ranking import top_k
from comarca.plans.cleaning import (
    DEATHS_NON_PROVINCE_LABELS,
    SECTOR_NON_PROVINCE_LABELS,
    repair_province_code,
)
from comarca.plans.star import PROVINCE_KEY
from comarca.sources.datasets import COUNTRY_COL, FILE_KEY


def _with_lookup_name(
    df: DataFrame, raw_code_col: str, geography: DataFrame
) -> DataFrame:
    """Add the repaired `cpro`, an `in_lookup` flag, and the first non-null name for that code in the lookup."""
    lookup_names = geography.groupBy(*PROVINCE_KEY).agg(
        F.expr("true AS in_lookup"),
        F.expr(
            "min_by(cpro_name, line_no) FILTER (WHERE cpro_name IS NOT NULL) AS lookup_name"
        ),
    )
    repaired_df = with_columns_evaluated_once(
        df, code=parse_count(raw_code_col)
    ).withColumn("cpro", repair_province_code("code"))
    return lookup_join(repaired_df, lookup_names, PROVINCE_KEY, "left")


def fill_province_names(raw_population: DataFrame, geography: DataFrame) -> DataFrame:
    """Return each population row's province name, falling back to the cleaned lookup when it is blank."""
    enriched_df = _with_lookup_name(raw_population, "cpro", geography).withColumn(
        "given", strip("provincia") != ""
    )
    return enriched_df.select(
        *FILE_KEY,
        "line_no",
        "cpro",
        F.when(F.col("given"), remove_punctuation("provincia"))
        .otherwise(F.col("lookup_name"))
        .alias("cpro_name"),
        F.expr(
            "IF(given, 'given', nvl2(lookup_name, 'lookup', 'none')) AS name_source"
        ),
    )


def audit_code_repairs(raw_population: DataFrame, geography: DataFrame) -> DataFrame:
    """Report each raw code's repaired value and how many of its rows have a name that differs from the lookup."""
    code_name_counts = (
        raw_population.filter("cpro IS NOT NULL")
        .groupBy(COUNTRY_COL, F.expr("cpro AS raw_code"), "provincia")
        .agg(F.expr("count(*) AS row_count"))
    )
    enriched_df = _with_lookup_name(
        code_name_counts, "raw_code", geography
    ).withColumns(
        {
            "in_lookup": F.isnotnull("in_lookup"),
            "lookup_name": strip("lookup_name"),
            "own_name": strip(remove_punctuation("provincia")),
        }
    )
    mismatch_count_expr = "nvl2(lookup_name, sum(IF(own_name NOT IN ('', lookup_name), row_count, 0)), NULL) AS other_name_rows"
    return (
        enriched_df.groupBy(COUNTRY_COL, "raw_code", "cpro", "in_lookup", "lookup_name")
        .agg(*sum_columns("row_count"), F.expr(mismatch_count_expr))
        .select(
            COUNTRY_COL,
            "raw_code",
            "cpro",
            "row_count",
            "in_lookup",
            "lookup_name",
            "other_name_rows",
        )
    )


def _count_labels(df: DataFrame) -> DataFrame:
    return df.groupBy(COUNTRY_COL, "province_label").agg(
        F.expr("count(*) AS row_count")
    )


def _extract_province_labels(raw: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(raw, province_label=strip("provincias")).select(
        COUNTRY_COL, "province_label"
    )


def get_top_unparsed_labels(raw_deaths: DataFrame, k: int = 50) -> DataFrame:
    """Return each country's `k` most frequent province labels that do not parse as code and name, including null."""
    is_recognized = F.col("province_label").rlike(CODE_AND_NAME_PATTERN) | is_label(
        "province_label", DEATHS_NON_PROVINCE_LABELS
    )
    unparsed_counts = _count_labels(
        _extract_province_labels(raw_deaths).filter(
            F.isnull("province_label") | ~is_recognized
        )
    )
    ranked_df = top_k(
        unparsed_counts,
        [COUNTRY_COL],
        [F.desc("row_count"), "province_label"],
        k,
        "label_rank",
    )
    return ranked_df.select(COUNTRY_COL, "label_rank", "province_label", "row_count")


def fuzzy_match_labels(
    raw_deaths: DataFrame,
    raw_sector: DataFrame,
    geography: DataFrame,
    max_edits: int = 2,
) -> DataFrame:
    """Match each label without a code to the closest province name by edit distance, breaking ties by lowest code."""

    def normalize_name(col_name: str):
        return F.lower(strip(remove_punctuation(col_name)))

    uncoded_labels = union_by_name(
        map(_extract_province_labels, (raw_deaths, raw_sector))
    ).filter(F.col("province_label").rlike(r"\A[^0-9]"))
    labels = _count_labels(
        drop_labels(
            uncoded_labels,
            "province_label",
            DEATHS_NON_PROVINCE_LABELS + SECTOR_NON_PROVINCE_LABELS,
        )
    )
    labels = with_columns_evaluated_once(
        labels, spelling=normalize_name("province_label")
    )
    lookup_names = with_columns_evaluated_once(
        drop_incomplete(geography, ["cpro", "cpro_name"]),
        name=normalize_name("cpro_name"),
    )
    lookup_names = lookup_names.groupBy(COUNTRY_COL, "name").agg(
        F.expr("min_by(cpro, bigint(cpro)) AS cpro")
    )
    best_matches = (
        match_within_edit_distance(
            labels, lookup_names, [COUNTRY_COL], "spelling", "name", max_edits
        )
        .join(lookup_names, [COUNTRY_COL, "name"])
        .groupBy(COUNTRY_COL, "spelling")
        .agg(F.expr("min(struct(edit_distance, bigint(cpro) AS code, cpro)) AS best"))
    )
    return labels.join(best_matches, [COUNTRY_COL, "spelling"], "left").selectExpr(
        COUNTRY_COL,
        "province_label",
        "row_count",
        "best.cpro AS cpro",
        "bigint(best.edit_distance) AS edit_distance",
    )
