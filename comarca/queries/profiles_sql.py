"""DuckDB SQL equivalents of the exact (non-approximate) profiling queries."""

from comarca.queries import sql_terms as sql
from comarca.queries.transform_sql import impute_deaths_sql, parse_population_sql
from comarca.sources.datasets import RAW_FIELDS

RAW_CELLS = sql.union_all(
    *(
        f"""SELECT country_id, 'raw_{dataset}' AS table_name, '{field}' AS column_name, {field} AS cell,
                   {pos} AS place
            FROM raw_{dataset}"""
        for dataset, fields in RAW_FIELDS.items()
        for pos, field in enumerate(fields)
    )
)

RAW_COLUMN_PROFILE = f"""
SELECT country_id, table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER ({sql.strip("cell")} = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
       max(length(cell)) AS max_length
FROM ({RAW_CELLS}) GROUP BY ALL"""

NULL_PROFILE = f"""
SELECT country_id, table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_rows
FROM ({RAW_CELLS}) GROUP BY ALL"""

TABLE_PROFILE = f"""
SELECT country_id, table_name, row_count, count(*) AS column_count, sum(null_rows)::BIGINT AS null_cells,
       string_agg(column_name || ' ' || inferred, ', ' ORDER BY place) AS column_types
FROM (SELECT country_id, table_name, column_name, place, count(*) AS row_count, count(*) - count(cell) AS null_rows,
             {sql.inferred_type("kind")} AS inferred
      FROM (SELECT *, {sql.infer_value_kind("cell")} AS kind FROM ({RAW_CELLS})) GROUP BY ALL)
GROUP BY ALL"""

_MISSING_COUNTS = ", ".join(
    f"count(*) FILTER ({sql.is_missing(field)}) AS {field}_nulls"
    for field in ("cpro", "cmun", "pob", "hombres", "mujeres")
)

POPULATION_FILE_PROFILE = f"""
SELECT country_id, file_name, {sql.FILE_YEAR} AS ref_year, count(*) AS row_count, {_MISSING_COUNTS},
       count(DISTINCT {sql.remove_punctuation("provincia")}) FILTER (place > 1) AS province_names
FROM (SELECT *, row_number() OVER (PARTITION BY country_id, file_name ORDER BY line_no) AS place FROM raw_population)
WHERE {sql.IS_POPULATION_FILE} GROUP BY country_id, file_name"""

POPULATION_DROP_AUDIT = f"""
WITH start AS (
    SELECT country_id, unnest([1, 2, 3]) AS step_no,
           [male IS NULL, mun_name IS NULL, code IS NULL] AS firsts,
           [female IS NULL, number IS NULL, cpro_name IS NULL] AS seconds,
           least(list_position(firsts, true), list_position(seconds, true), 4) AS dropped_at
    FROM ({parse_population_sql("raw_population")}) WHERE NOT quarantined AND NOT is_first
)
SELECT country_id, step_no, count(*) FILTER (dropped_at >= step_no) AS rows_before,
       count(*) FILTER (dropped_at = step_no AND firsts[step_no]) AS first_nulls,
       count(*) FILTER (dropped_at = step_no AND seconds[step_no]) AS second_nulls,
       count(*) FILTER (dropped_at > step_no) AS rows_after
FROM start GROUP BY country_id, step_no"""

IMPUTE_DEATHS_TRACE = f"""
SELECT country_id, line_no, observed,
       CASE WHEN observed IS NOT NULL THEN 'observed' WHEN group_filled IS NOT NULL THEN 'group'
            WHEN filled_value IS NOT NULL THEN 'country' ELSE 'none' END AS fill_source,
       filled_value, round_even(filled_value, 0)::BIGINT AS total
FROM ({impute_deaths_sql("raw_deaths")})"""
