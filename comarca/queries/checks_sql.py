"""DuckDB SQL equivalents of the data quality checks, covering all ten primary keys and eleven foreign keys."""

from comarca.plans.star import TABLES, TableSpec
from comarca.queries import sql_terms as sql
from comarca.queries.tables_sql import with_star_ctes
from comarca.queries.transform_sql import POPULATION_WITH_LOOKUP


def _duplicate_keys_sql(table: TableSpec) -> str:
    key_columns = ", ".join(table.key)
    return f"""
    SELECT country_id, '{table.name}' AS table_name, concat_ws('|', {key_columns}) AS key_text, count(*) AS row_count
    FROM {table.name} GROUP BY country_id, {key_columns} HAVING count(*) > 1"""


def _orphan_keys_sql(child: TableSpec, parent: TableSpec) -> str:
    key_columns = ", ".join(parent.key)
    return f"""
    SELECT country_id, '{child.name}' AS child_table, '{parent.name}' AS parent_table,
           concat_ws('|', {key_columns}) AS key_text, count(*) AS orphan_rows
    FROM {child.name} ANTI JOIN {parent.name} USING (country_id, {key_columns}) GROUP BY country_id, {key_columns}"""


def _bound_violation_exprs(table: TableSpec) -> dict[str, str]:
    """Map each bounded column to an expression that returns its length or value if out of bounds, otherwise NULL."""
    violation_exprs = {}
    for column in table.key + table.values:
        size_expr = column
        allowed_range = "-2147483648 AND 2147483647"
        if column not in table.numbers:
            max_length = {"sex": 50, "death_cause_name": 300}.get(column, 200)
            size_expr = rf"length({column}) + len(regexp_extract_all({column}, '[^\x{{0}}-\x{{FFFF}}]'))"
            allowed_range = f"0 AND {max_length}"
        if column != "total_value":
            violation_exprs[column] = (
                f"IF({size_expr} BETWEEN {allowed_range}, NULL, {size_expr})"
            )
    return violation_exprs


def _oversized_values_sql(table: TableSpec) -> list[str]:
    return [
        f"""SELECT country_id, '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS bad_rows,
                   max({violation_expr}) AS largest
            FROM {table.name} WHERE {violation_expr} IS NOT NULL GROUP BY country_id"""
        for column, violation_expr in _bound_violation_exprs(table).items()
    ]


def _oversized_rows_sql(table: TableSpec) -> str:
    return f"""
    SELECT country_id, '{table.name}', count(*) FROM {table.name}
    WHERE coalesce({", ".join(_bound_violation_exprs(table).values())}) IS NOT NULL GROUP BY country_id"""


def _nulls(dataset: str, relation: str, *columns: str) -> list[str]:
    return [
        f"""SELECT country_id, 'staged_{dataset}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                   count(*) FILTER (isfinite({column}::DOUBLE) IS NOT TRUE) AS null_rows
            FROM {relation} GROUP BY country_id"""
        for column in columns
    ]


DUPLICATE_KEYS = sql.union_all(*map(_duplicate_keys_sql, TABLES))
ORPHAN_KEYS = sql.union_all(
    *(_orphan_keys_sql(child, parent) for child in TABLES for parent in child.parents)
)
OVERSIZED_VALUES = sql.union_all(
    *(statement for table in TABLES for statement in _oversized_values_sql(table))
)
OVERSIZED_ROWS = sql.union_all(*map(_oversized_rows_sql, TABLES))

CHECK_PRIMARY_KEYS = with_star_ctes(DUPLICATE_KEYS)
CHECK_FOREIGN_KEYS = with_star_ctes(ORPHAN_KEYS)
CHECK_TYPE_BOUNDS = with_star_ctes(OVERSIZED_VALUES)
CHECK_NOT_NULL = with_star_ctes(
    sql.union_all(
        *_nulls("geography", "geography", "codauto", "cpro"),
        *_nulls(
            "population",
            "residents",
            "cpro",
            "mun_number",
            "ref_year",
            "population",
            "male",
            "female",
        ),
        *_nulls("sector", "sector", "cpro", "ref_year", "total"),
        *_nulls("deaths", "deaths", "cpro", "ref_year", "total"),
    )
)

CHECK_TOTAL_IS_SUM = with_star_ctes("""
SELECT *, population_total - male_total - female_total AS difference FROM fact_population_municipality
WHERE population_total <> male_total + female_total""")

CHECK_SECTOR_SHARES_SUM = with_star_ctes("""
SELECT country_id, cpro, ref_year, count(DISTINCT economic_sector) AS sectors, sum(total_value) AS share_sum,
       round(sum(total_value), 6) BETWEEN 98 AND 102 AS in_range
FROM fact_economic_sector WHERE economic_sector <> 'Total' GROUP BY ALL""")

RECONCILE_NATIONAL_DEATHS = f"""
SELECT country_id, causa_de_muerte, sexo, periodo, max(deaths) FILTER (is_national) AS national_total,
       count(*) FILTER (NOT is_national) AS component_rows,
       count(*) FILTER (NOT is_national AND deaths IS NULL) AS missing_rows,
       coalesce(sum(deaths) FILTER (NOT is_national), 0)::BIGINT AS component_total,
       national_total - component_total AS difference
FROM (SELECT country_id, {sql.strip("causa_de_muerte")} AS causa_de_muerte, {sql.strip("sexo")} AS sexo,
             {sql.strip("periodo")} AS periodo, lower({sql.strip("provincias")}) = 'nacional' AS is_national,
             {sql.parse_integer_measure("total")} AS deaths
      FROM raw_deaths WHERE causa_de_muerte || sexo || periodo || provincias IS NOT NULL)
GROUP BY country_id, causa_de_muerte, sexo, periodo HAVING national_total IS NOT NULL"""

POPULATION_DUPLICATE_COUNT = with_star_ctes("""
SELECT country_id, coalesce(sum(copies), 0)::BIGINT AS complete_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows,
       count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (versions > 1) AS conflicting_keys
FROM (SELECT DISTINCT country_id FROM staged_population)
LEFT JOIN (SELECT country_id, count(*) AS copies, count(DISTINCT (population, male, female)) AS versions
           FROM complete_residents GROUP BY country_id, cpro, mun_number, ref_year) USING (country_id)
GROUP BY country_id""")

MUNICIPALITY_YEAR_GAPS = with_star_ctes(
    """
SELECT country_id, cpro, mun_number, ref_year + 1 AS gap_from, lead(ref_year) OVER years - 1 AS gap_to,
       gap_to - gap_from + 1 AS missing_years, population_total AS total_before,
       lead(population_total) OVER years AS total_after
FROM fact_population_municipality
WINDOW years AS (PARTITION BY country_id, cpro, mun_number ORDER BY ref_year) QUALIFY missing_years > 0"""
)

UNREADABLE_POPULATION_NUMBERS = f"""
SELECT country_id, file_name, line_no, column_name, raw_text
FROM raw_population UNPIVOT (raw_text FOR column_name IN (cpro, cmun, pob, hombres, mujeres))
WHERE {sql.is_unreadable("raw_text")}"""

PROVINCE_CODE_REPAIR_AUDIT = f"""
SELECT country_id, raw_code, cpro, count(*) AS row_count, found IS NOT NULL AS in_lookup, known AS lookup_name,
       IF(known IS NULL, NULL, count(*) FILTER (own <> '' AND own <> known)) AS other_name_rows
FROM (SELECT *, {sql.strip("lookup_name")} AS known, {sql.strip(sql.remove_punctuation("provincia"))} AS own
      FROM ({POPULATION_WITH_LOOKUP}) WHERE raw_code IS NOT NULL)
GROUP BY country_id, raw_code, cpro, found, known"""

TOP_UNPARSED_PROVINCES = f"""
SELECT country_id,
       row_number() OVER (PARTITION BY country_id ORDER BY count(*) DESC, province_label NULLS FIRST) AS label_rank,
       province_label, count(*) AS row_count
FROM (SELECT country_id, {sql.strip("provincias")} AS province_label FROM raw_deaths)
WHERE (lower(province_label) IN ('nacional', 'extranjero')
       OR regexp_matches(province_label, '{sql.PROVINCE_LABEL_PATTERN}')) IS NOT TRUE
GROUP BY country_id, province_label QUALIFY label_rank <= 50"""
