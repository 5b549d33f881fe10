"""DuckDB SQL equivalents of the ingestion queries."""

from comarca.queries.sql_terms import (
    FILE_YEAR,
    IS_POPULATION_FILE,
    inferred_type,
    infer_value_kind,
)
from comarca.queries.transform_sql import clean_population_sql

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^";][^;]*|);'

CLASSIFIED_LINES = f"""
WITH split AS (
    SELECT *, regexp_full_match(line_text || ';', '(?:{_FIELD_PATTERN})*') AS sound,
           [IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ';', '{_FIELD_PATTERN}', 1)] AS fields
    FROM source_lines WHERE line_text <> ''
), placed AS (
    SELECT *, row_number() OVER file_order AS place, first(len(fields)) OVER file_order AS width,
           bool_and(sound) OVER (PARTITION BY country_id, file_name) AS landed
    FROM split WINDOW file_order AS (PARTITION BY country_id, file_name ORDER BY line_no)
)
SELECT *, CASE WHEN NOT landed THEN 'failed' WHEN place = 1 THEN 'header' WHEN len(fields) > width THEN 'long'
               WHEN len(fields) < width THEN 'short' ELSE 'ok' END AS verdict
FROM placed"""

PARSE_SOURCE_LINES = f"""
SELECT country_id, file_name, line_no, verdict, IF(landed, len(fields), NULL) AS field_count,
       CASE WHEN verdict NOT IN ('failed', 'long') THEN
           array_to_string([IF(regexp_matches(f, '[,"]'), '"' || replace(f, '"', '""') || '"', f) FOR f IN fields], ',')
           || repeat(',', greatest(width - len(fields), 0))
       END AS landed_text
FROM ({CLASSIFIED_LINES})"""

CSV_SCAN_TOLERANT = f"""
SELECT country_id, file_name, line_no, IF(sound, 'more fields than the header', 'broken quote') AS reason, line_text
FROM ({CLASSIFIED_LINES}) WHERE verdict = 'long' OR NOT sound"""

LAND_SOURCE_FILES = f"""
WITH landed AS (
    SELECT country_id, file_name, width AS column_count,
           count(*) FILTER (verdict IN ('ok', 'short')) AS landed_rows,
           count(*) FILTER (verdict = 'long') AS rejected_lines,
           sum(IF(verdict IN ('ok', 'short'), width - len([f FOR f IN fields IF f <> '']), 0))::BIGINT AS missing_cells
    FROM ({CLASSIFIED_LINES}) WHERE landed GROUP BY country_id, file_name, width
)
SELECT country_id, file_name, IF(column_count IS NULL, 'failed', 'landed') AS status,
       column_count, landed_rows, rejected_lines, missing_cells
FROM (SELECT DISTINCT country_id, file_name FROM source_lines) LEFT JOIN landed USING (country_id, file_name)"""


def _landed_rows_sql(file_filter: str, skip_rows: int, *column_names: str) -> str:
    select_list = ", ".join(
        f"nullif(fields[{pos}], '') AS {name}"
        for pos, name in enumerate(column_names, start=1)
    )
    return f"""
    SELECT country_id, file_name, line_no, {select_list} FROM ({CLASSIFIED_LINES})
    WHERE {file_filter} AND width = {len(column_names)} AND place > {skip_rows} AND verdict IN ('ok', 'short')"""


IS_SECTOR_FILE = "file_name = 'economic_sector_province.csv'"
IS_DEATHS_FILE = "file_name = 'death_causes_province.csv'"

LANDED_POPULATION = _landed_rows_sql(
    IS_POPULATION_FILE,
    2,
    "cpro",
    "provincia",
    "cmun",
    "nombre",
    "pob",
    "hombres",
    "mujeres",
)
LANDED_SECTOR = _landed_rows_sql(
    IS_SECTOR_FILE, 1, "provincias", "sector_economico", "periodo", "total"
)
LANDED_DEATHS = _landed_rows_sql(
    IS_DEATHS_FILE, 1, "causa_de_muerte", "sexo", "provincias", "periodo", "total"
)

COUNTRIES_WITH_USABLE_FILES = f"""
SELECT country_id FROM ({LAND_SOURCE_FILES}) WHERE status = 'landed' GROUP BY country_id
HAVING bool_and(column_count = 7 AND {FILE_YEAR} IS NOT NULL) FILTER ({IS_POPULATION_FILE})
   AND bool_and(column_count = 4) FILTER ({IS_SECTOR_FILE})
   AND bool_and(column_count = 5) FILTER ({IS_DEATHS_FILE})"""

READ_POPULATION_FILES = clean_population_sql(f"({LANDED_POPULATION})", repairs=False)

POPULATION_HEADER_DRIFT = f"""
SELECT country_id, field_no, heading, count(*) AS file_count, min(file_name) AS first_file, max(file_name) AS last_file
FROM (SELECT country_id, file_name, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS heading
      FROM ({CLASSIFIED_LINES}) WHERE landed AND place = 2 AND {IS_POPULATION_FILE})
GROUP BY ALL"""

_VALUE_KINDS = ("missing", "integer", "decimal", "text")

LANDED_COLUMN_TYPES = f"""
SELECT country_id, file_name, field_no, {inferred_type("kind")} AS inferred_type,
       {", ".join(f"count(*) FILTER (kind = '{kind}') AS {kind}_values" for kind in _VALUE_KINDS)}
FROM (SELECT *, IF(place > IF({IS_POPULATION_FILE}, 2, 1), {infer_value_kind("fields[field_no]")}, NULL) AS kind
      FROM (SELECT *, unnest(generate_series(1, width)) AS field_no FROM ({CLASSIFIED_LINES})
            WHERE verdict NOT IN ('failed', 'long')))
GROUP BY ALL"""
