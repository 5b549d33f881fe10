"""DuckDB SQL equivalents of the individual cleaning steps."""

from comarca.queries import sql_terms as sql
from comarca.queries.ingest_sql import (
    CLASSIFIED_LINES,
    CSV_SCAN_TOLERANT,
    LANDED_POPULATION,
)
from comarca.queries.tables_sql import DIM_MUNICIPALITY, with_star_ctes
from comarca.queries.transform_sql import (
    CLEAN_GEOGRAPHY,
    impute_sector_sql,
    yearly_mean_sql,
)

_IMPUTED_SHARES = impute_sector_sql("raw_sector")

RENAME_POSITIONAL = f"""
{LANDED_POPULATION}
UNION ALL BY NAME
SELECT * EXCLUDE (line_text) FROM ({CSV_SCAN_TOLERANT}) WHERE {sql.IS_POPULATION_FILE}
UNION ALL BY NAME
SELECT country_id, file_name, line_no, 'file does not have 7 columns' AS reason FROM ({CLASSIFIED_LINES})
WHERE {sql.IS_POPULATION_FILE} AND verdict = 'header' AND width <> 7"""

PROJECT_RENAME = """
SELECT country_id, cpro, mun_number, ref_year,
       population AS population_total, male AS male_total, female AS female_total
FROM staged_population"""

YEAR_FROM_FILENAME = f"SELECT DISTINCT country_id, file_name, {sql.FILE_YEAR} AS ref_year FROM raw_population"

DROP_FIRST_ROW = """
SELECT * FROM raw_population QUALIFY row_number() OVER (PARTITION BY country_id, file_name ORDER BY line_no) > 1"""

DROP_NULL_REQUIRED = "SELECT * FROM staged_deaths WHERE cpro IS NOT NULL AND ref_year IS NOT NULL AND total IS NOT NULL"

EXCLUDE_LABELS = f"SELECT * FROM raw_deaths WHERE lower({sql.strip('provincias')}) NOT IN ('nacional', 'extranjero')"

REPAIR_BY_YEAR = f"""
SELECT country_id, file_name, line_no, ref_year, cmun, {sql.repair_municipality_number("number", "ref_year")} AS mun_number
FROM (SELECT *, {sql.FILE_YEAR} AS ref_year, {sql.count("cmun")} AS number FROM raw_population)"""

CONFORM_TYPES = f"""
SELECT country_id, {sql.integer("cpro")} AS cpro, ref_year, {sql.label("economic_sector")} AS economic_sector,
       IF(isfinite(total), total, NULL) AS total_value, line_no
FROM staged_sector"""

STRIP_PUNCTUATION = f"""
SELECT country_id, file_name, line_no, nombre, {sql.remove_punctuation("nombre")} AS mun_name FROM raw_population"""

CLEAN_INT = f"""
SELECT country_id, file_name, line_no, pob, {sql.count("pob")} AS population, {sql.is_unreadable("pob")} AS unreadable
FROM raw_population"""

PARSE_MEASURE = f"""
SELECT country_id, line_no, total, {sql.parse_integer_measure("total")} AS as_integer, {sql.parse_decimal_measure("total")} AS as_decimal
FROM raw_sector"""

COERCE_NUMERIC = f"""
SELECT country_id, line_no, cpro, {sql.integer("cpro")} AS as_integer, IF(isfinite(number), number, NULL) AS as_double
FROM (SELECT *, TRY_CAST({sql.strip("cpro")} AS DOUBLE) AS number FROM staged_deaths)"""

CLEAN_STR = f"SELECT country_id, line_no, mun_name, {sql.label('mun_name')} AS stored_name FROM staged_population"

SPLIT_CODE_NAME = f"""
SELECT country_id, line_no, provincias, {sql.split_province_label(sql.strip("provincias"))} FROM raw_sector"""

PARSE_QUARTER = f"""
SELECT country_id, line_no, periodo, {sql.extract_quarter_part("periodo", 1)} AS ref_year,
       {sql.extract_quarter_part("periodo", 2)} AS quarter_no
FROM raw_sector"""

SPLIT_CAUSE = f"SELECT country_id, line_no, causa_de_muerte, {sql.split_death_cause('causa_de_muerte')} FROM raw_deaths"

CODE_DIV10 = f"""
SELECT country_id, file_name, line_no, cpro, {sql.count("cpro")} AS as_read, {sql.deflated("as_read")} AS deflated
FROM raw_population"""

NORMALIZE_CODE = f"""
SELECT country_id, line_no, cpro, {sql.normalize_province_code("digits")} AS normalized
FROM (SELECT *, TRY_CAST(regexp_replace(cpro, '[^0-9]', '', 'g') AS BIGINT) AS digits FROM raw_geography)"""

ROUND_TO_INT = """
SELECT country_id, line_no, total, round_even(IF(isfinite(total), total, NULL), 0)::BIGINT AS whole_percent
FROM staged_sector"""

IMPUTE_GROUP_MEAN = f"SELECT country_id, line_no, observed, group_filled AS filled_value FROM ({_IMPUTED_SHARES})"

IMPUTE_GLOBAL_MEAN = f"""
SELECT country_id, line_no, observed, coalesce(observed, avg(observed) OVER (PARTITION BY country_id)) AS filled_value
FROM ({_IMPUTED_SHARES})"""

IMPUTE_CASCADE = f"""
SELECT country_id, line_no, observed,
       CASE WHEN observed IS NOT NULL THEN 'observed' WHEN group_filled IS NOT NULL THEN 'group'
            WHEN filled_value IS NOT NULL THEN 'scope' ELSE 'none' END AS fill_source,
       round_even(filled_value, 0)::BIGINT AS total
FROM ({_IMPUTED_SHARES})"""

QUARTER_TO_YEAR_MEAN = yearly_mean_sql(_IMPUTED_SHARES, "observed")

DEDUPE_MAX = with_star_ctes(
    "SELECT * REPLACE (max(total_deaths) AS total_deaths) FROM fact_deaths GROUP BY ALL"
)

DISTINCT_ROWS = "SELECT * EXCLUDE (line_no), min(line_no) AS line_no FROM staged_population GROUP BY ALL"

DEDUPE_KEEP_FIRST = f"""
SELECT country_id, province AS cpro, mun_number, provincia, nombre, pob, hombres, mujeres
FROM (SELECT *, {sql.count("cpro")} AS code, {sql.count("cmun")} AS number, {sql.FILE_YEAR} AS ref_year,
             {sql.normalize_province_code(sql.deflated("code"))} AS province,
             {sql.repair_municipality_number("number", "ref_year")} AS mun_number
      FROM raw_population WHERE {sql.IS_POPULATION_FILE})
WHERE code IS NOT NULL AND number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_id, province, mun_number ORDER BY file_name, line_no) = 1"""

COUNT_DISTINCT = f"""
SELECT country_id, count(DISTINCT codauto) AS autonomies, count(DISTINCT cpro) AS provinces
FROM ({CLEAN_GEOGRAPHY}) GROUP BY country_id"""

SORT_BY_KEY = f"{DIM_MUNICIPALITY} ORDER BY country_id, cpro, mun_number"

UNION_ALL = sql.union_all(
    *(
        f"SELECT country_id, {sql.integer('cpro')} AS cpro, ref_year, line_no, '{name}' AS dataset FROM staged_{name}"
        for name in ("population", "sector", "deaths")
    )
)

UNION_DISTINCT = (
    f"SELECT DISTINCT country_id, cpro FROM ({UNION_ALL}) WHERE cpro IS NOT NULL"
)
