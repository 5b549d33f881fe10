"""DuckDB SQL for the expected result of each load, starting from an empty warehouse."""

from comarca.plans.star import SPECS_BY_NAME
from comarca.queries import ingest_sql, reports_sql, transform_sql
from comarca.queries.checks_sql import (
    ORPHAN_KEYS,
    OVERSIZED_ROWS,
    OVERSIZED_VALUES,
    DUPLICATE_KEYS,
)
from comarca.queries.sql_terms import union_all
from comarca.queries.tables_sql import with_star_ctes, build_star_ctes

_CONTROL_MEASURES = {
    "fact_deaths": "total_deaths",
    "fact_population_municipality": "population_total",
}
_BUILT_COUNTS = union_all(
    *(f"""SELECT country_id, '{name}' AS table_name, count(*) AS built_rows,
                   sum({_CONTROL_MEASURES.get(name, "NULL")})::BIGINT AS total
            FROM {name} GROUP BY country_id""" for name in SPECS_BY_NAME)
)
_INPUT_COUNTRIES = union_all(
    *(
        f"SELECT DISTINCT country_id FROM {table}"
        for table in ("geography", "residents", "sector", "deaths")
    )
)
_INVALID_COUNTRIES = union_all(
    *(
        f"SELECT country_id FROM ({check_sql})"
        for check_sql in (DUPLICATE_KEYS, ORPHAN_KEYS, OVERSIZED_VALUES)
    )
)

_LOAD_STATUS = f"""
SELECT country_id, CASE WHEN count(*) < 4 THEN 'missing_input' WHEN country_id IN ({_INVALID_COUNTRIES}) THEN 'refused'
                        ELSE 'loaded' END AS status
FROM ({_INPUT_COUNTRIES}) GROUP BY country_id"""

_STORED_COUNTS = f"""
SELECT country_id, table_name, status, coalesce(built_rows, 0) AS built_rows,
       IF(status = 'loaded', coalesce(built_rows, 0), 0) AS stored_rows, IF(status = 'loaded', total, NULL) AS total
FROM (SELECT *, unnest({list(SPECS_BY_NAME)}) AS table_name FROM ({_LOAD_STATUS}))
LEFT JOIN ({_BUILT_COUNTS}) USING (country_id, table_name)"""

WAREHOUSE_FULL_REFRESH = with_star_ctes(
    f"SELECT * EXCLUDE (total) FROM ({_STORED_COUNTS})"
)

WAREHOUSE_RESTART_AFTER_STOP = with_star_ctes(f"""
SELECT country_id, table_name,
       IF(table_name IN ('fact_economic_sector', 'fact_population_municipality'), 0, stored_rows) AS rows_at_stop,
       stored_rows AS rows_after_restart
FROM ({_STORED_COUNTS}) WHERE status = 'loaded'""")

WAREHOUSE_SQL_LOAD = with_star_ctes(
    f"""
SELECT table_name, coalesce(sum(stored_rows), 0)::BIGINT AS stored_rows,
       count(*) FILTER (stored_rows > 0) AS countries, sum(total)::BIGINT AS control_total
FROM (SELECT unnest({list(SPECS_BY_NAME)}) AS table_name) LEFT JOIN ({_STORED_COUNTS}) USING (table_name) GROUP BY table_name"""
)

_VIOLATION_COUNTS = {
    "repeated_keys": f"SELECT country_id, table_name, count(*) FROM ({DUPLICATE_KEYS}) GROUP BY ALL",
    "orphan_rows": f"SELECT country_id, child_table, sum(orphan_rows) FROM ({ORPHAN_KEYS}) GROUP BY ALL",
    "oversized_rows": OVERSIZED_ROWS,
}
_VIOLATION_JOINS = " ".join(
    f"LEFT JOIN ({count_sql}) AS by_{name} (country_id, table_name, {name}) USING (country_id, table_name)"
    for name, count_sql in _VIOLATION_COUNTS.items()
)

WAREHOUSE_LOAD_FINDINGS = with_star_ctes(f"""
SELECT country_id, table_name, status, built_rows AS row_count, coalesce(repeated_keys, 0) AS repeated_keys,
       coalesce(orphan_rows, 0)::BIGINT AS orphan_rows, 0::BIGINT AS incomplete_rows,
       coalesce(oversized_rows, 0) AS oversized_rows
FROM ({_STORED_COUNTS}) {_VIOLATION_JOINS}""")

WAREHOUSE_INTEGRITY_AUDIT = with_star_ctes(f"""
SELECT country_id, table_name, stored_rows AS row_count, 0::BIGINT AS repeated_keys, 0::BIGINT AS orphan_rows,
       0::BIGINT AS incomplete_rows, 0::BIGINT AS oversized_rows
FROM ({_STORED_COUNTS}) WHERE stored_rows > 0""")

REFRESH_DASHBOARD_TABLES = with_star_ctes(
    f"""
WITH published AS (
    SELECT country_id, 'deaths_by_cause_sex_autonomy' AS report, total_deaths AS control
    FROM ({reports_sql.DEATHS_BY_CAUSE_SEX_AUTONOMY})
    UNION ALL SELECT country_id, 'sector_share_by_autonomy', provinces FROM ({reports_sql.SECTOR_SHARE_BY_AUTONOMY})
    UNION ALL SELECT country_id, 'population_by_sex', population_total FROM ({reports_sql.POPULATION_BY_SEX})
), due AS (
    SELECT country_id, status = 'loaded' AS refreshed,
           unnest(['deaths_by_cause_sex_autonomy', 'sector_share_by_autonomy', 'population_by_sex']) AS report
    FROM ({_LOAD_STATUS})
)
SELECT country_id, report, refreshed, count(control) FILTER (refreshed) AS published_rows,
       coalesce(sum(control) FILTER (refreshed), 0)::BIGINT AS control_total
FROM due LEFT JOIN published USING (country_id, report) GROUP BY country_id, report, refreshed"""
)


def _full_pipeline_sql(delivering: str, staged: str, **cleaned_queries: str) -> str:
    input_ctes = "".join(
        f"clean_{dataset} AS MATERIALIZED (FROM ({query}) SEMI JOIN staged USING (country_id)),"
        for dataset, query in cleaned_queries.items()
    )
    aggregations = {
        "dimension_rows": "sum(stored_rows) FILTER (table_name LIKE 'dim%')",
        "death_rows": "sum(stored_rows) FILTER (table_name = 'fact_deaths')",
        "sector_rows": "sum(stored_rows) FILTER (table_name = 'fact_economic_sector')",
        "population_rows": "sum(stored_rows) FILTER (table_name = 'fact_population_municipality')",
        "deaths_sum": "sum(total) FILTER (table_name = 'fact_deaths')",
        "population_sum": "sum(total) FILTER (table_name = 'fact_population_municipality')",
    }
    return f"""
    WITH staged AS MATERIALIZED ({staged}), {input_ctes} {build_star_ctes("clean", "file_name, line_no")}
    SELECT country_id,
           CASE WHEN country_id NOT IN (FROM staged) THEN 2 WHEN max(status) = 'loaded' THEN 0 ELSE 4 END AS exit_code,
           {", ".join(f"coalesce({expr}, 0)::BIGINT AS {name}" for name, expr in aggregations.items())}
    FROM (SELECT DISTINCT country_id FROM {delivering}) LEFT JOIN ({_STORED_COUNTS}) USING (country_id) GROUP BY country_id"""


RAW_TO_WAREHOUSE = _full_pipeline_sql(
    delivering=f"({transform_sql.TRANSFORM_TO_STAGING})",
    staged=f"SELECT country_id FROM ({transform_sql.TRANSFORM_TO_STAGING}) WHERE status = 'staged'",
    population=transform_sql.CLEAN_POPULATION,
    geography=transform_sql.CLEAN_GEOGRAPHY,
    sector=transform_sql.CLEAN_SECTOR,
    deaths=transform_sql.CLEAN_DEATHS,
)

SOURCE_TO_WAREHOUSE = _full_pipeline_sql(
    delivering="source_lines",
    staged=f"""
        ({ingest_sql.COUNTRIES_WITH_USABLE_FILES}) INTERSECT ({transform_sql.COUNTRIES_WITH_USABLE_LOOKUP})
        EXCEPT SELECT country_id FROM ({transform_sql.parse_population_sql(f"({ingest_sql.LANDED_POPULATION})")})
               WHERE quarantined""",
    population=ingest_sql.READ_POPULATION_FILES,
    geography=transform_sql.CLEAN_GEOGRAPHY,
    sector=transform_sql.clean_sector_sql(f"({ingest_sql.LANDED_SECTOR})"),
    deaths=transform_sql.clean_deaths_sql(f"({ingest_sql.LANDED_DEATHS})"),
)

_MERGE_KEY = "country_id, cpro, mun_number, ref_year"
_IS_COMPLETE = """
    cpro IS NOT NULL AND mun_number IS NOT NULL AND ref_year IS NOT NULL
    AND population_total IS NOT NULL AND male_total IS NOT NULL AND female_total IS NOT NULL"""
_DELIVERED_YEARS = f"""
    SELECT {_MERGE_KEY}, max(population_total) AS population_total, max(male_total) AS male_total,
           max(female_total) AS female_total
    FROM population_updates WHERE update_kind = 'year' AND {_IS_COMPLETE} GROUP BY ALL"""

WAREHOUSE_APPEND = with_star_ctes(
    f"""
WITH offers AS (
    SELECT country_id, count(*) AS offered_rows, count(fact.male_total) AS clashing_rows,
           count(*) - count(mun_name) AS orphan_rows
    FROM ({_DELIVERED_YEARS}) LEFT JOIN fact_population_municipality fact USING ({_MERGE_KEY})
    LEFT JOIN dim_municipality USING (country_id, cpro, mun_number) GROUP BY country_id
)
SELECT country_id, IF(clashing_rows > 0 OR orphan_rows > 0, 'refused', 'appended') AS status,
       coalesce(fact_rows, 0) AS existing_rows, offered_rows, clashing_rows, orphan_rows,
       existing_rows + IF(status = 'appended', offered_rows, 0) AS stored_rows
FROM offers
LEFT JOIN (SELECT country_id, count(*) AS fact_rows FROM fact_population_municipality GROUP BY 1) USING (country_id)"""
)

INCREMENTAL_PARTITION_LOAD = with_star_ctes(
    f"""
WITH batch AS (FROM ({_DELIVERED_YEARS}) SEMI JOIN dim_municipality USING (country_id, cpro, mun_number))
SELECT *, true AS replaced FROM batch
UNION ALL SELECT *, false FROM fact_population_municipality ANTI JOIN batch USING (country_id, ref_year)"""
)

POPULATION_UPSERT = with_star_ctes(f"""
WITH winner AS (
    FROM population_updates SEMI JOIN dim_municipality USING (country_id, cpro, mun_number)
    WHERE {_IS_COMPLETE} AND published_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_MERGE_KEY} ORDER BY published_at DESC, update_id DESC) = 1
)
SELECT {_MERGE_KEY}, coalesce(winner.population_total, fact.population_total) AS population_total,
       coalesce(winner.male_total, fact.male_total) AS male_total,
       coalesce(winner.female_total, fact.female_total) AS female_total,
       CASE WHEN fact.population_total IS NULL THEN 'inserted'
            WHEN winner.population_total <> fact.population_total OR winner.male_total <> fact.male_total
                 OR winner.female_total <> fact.female_total THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       update_id
FROM fact_population_municipality fact FULL JOIN winner USING ({_MERGE_KEY})""")

REFRESH_PROVINCE_TOTALS = with_star_ctes(
    f"""
SELECT country_id, cpro, ref_year, count(*) AS municipalities, sum(merged.population_total)::BIGINT AS population_total,
       sum(merged.male_total)::BIGINT AS male_total, sum(merged.female_total)::BIGINT AS female_total,
       sum(fact.population_total)::BIGINT AS previous_total, count(*) FILTER (outcome <> 'unchanged') AS changed_rows
FROM ({POPULATION_UPSERT}) merged LEFT JOIN fact_population_municipality fact USING ({_MERGE_KEY}) GROUP BY ALL"""
)

_DIFF_ROWS = union_all(
    *(
        f"""SELECT country_id, '{name}' AS table_name, [{", ".join(f"{c}::VARCHAR" for c in spec.key)}] AS key,
                   [{", ".join(f"{column}::VARCHAR" for column in spec.columns)}] AS content FROM {name}"""
        for name, spec in SPECS_BY_NAME.items()
    )
)
_DELIVERY_CTES = ", ".join(
    f"{layer}_{name} AS MATERIALIZED (WITH {build_star_ctes(layer)} FROM ({query}))"
    for layer in ("staged", "restaged")
    for name, query in {"load": _STORED_COUNTS, "entries": _DIFF_ROWS}.items()
)
_PREVIOUSLY_LOADED_ROWS = "FROM staged_entries WHERE country_id IN (SELECT country_id FROM staged_load WHERE status = 'loaded')"

WAREHOUSE_RELOAD_FROM_CSV = f"""
WITH {_DELIVERY_CTES}, reloaded AS (SELECT country_id FROM restaged_load WHERE status = 'loaded'),
earlier AS ({_PREVIOUSLY_LOADED_ROWS}),
later AS (FROM restaged_entries WHERE country_id IN (FROM reloaded)
          UNION ALL FROM earlier WHERE country_id NOT IN (FROM reloaded)),
compared AS (SELECT country_id, table_name, earlier.content AS was, later.content AS now
             FROM earlier FULL JOIN later USING (country_id, table_name, key))
SELECT country_id, table_name, coalesce(restaged_load.status, 'not_delivered') AS status,
       count(was) AS rows_before, count(now) AS rows_after, count(now) FILTER (was IS NULL) AS added_rows,
       count(was) FILTER (now IS NULL) AS removed_rows, count(*) FILTER (was <> now) AS changed_rows
FROM staged_load FULL JOIN restaged_load USING (country_id, table_name)
LEFT JOIN compared USING (country_id, table_name) GROUP BY ALL"""

WAREHOUSE_APPEND_ALL_TABLES = f"""
WITH {_DELIVERY_CTES}, clashes AS (
    SELECT country_id, table_name, count(*) AS clashing
    FROM restaged_entries SEMI JOIN ({_PREVIOUSLY_LOADED_ROWS}) USING (country_id, table_name, key) GROUP BY ALL
), verdicts AS (
    SELECT country_id, table_name,
           CASE WHEN offer.status = 'missing_input' THEN offer.status
                WHEN country_id IN (SELECT country_id FROM clashes) THEN 'clash'
                ELSE replace(offer.status, 'loaded', 'appended') END AS status,
           coalesce(staged_load.stored_rows, 0) AS existing_rows, offer.built_rows AS offered_rows,
           coalesce(clashing, 0) AS clashing_rows
    FROM restaged_load AS offer LEFT JOIN staged_load USING (country_id, table_name)
    LEFT JOIN clashes USING (country_id, table_name)
)
SELECT *, existing_rows + IF(status = 'appended', offered_rows, 0) AS stored_rows FROM verdicts"""
