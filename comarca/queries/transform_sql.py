"""DuckDB SQL for the cleaning and staging transformations."""

from comarca.queries import sql_terms as sql


def parse_population_sql(source: str) -> str:
    """Build a query for all rows of the population files in `source`, with numeric fields parsed."""
    has_invalid_number = " OR ".join(
        map(sql.is_unreadable, ("cpro", "cmun", "pob", "hombres", "mujeres"))
    )
    return f"""
    SELECT country_id, file_name, line_no, {sql.count("cpro")} AS code, {sql.remove_punctuation("provincia")} AS cpro_name,
           {sql.count("cmun")} AS number, {sql.remove_punctuation("nombre")} AS mun_name, {sql.count("pob")} AS population,
           {sql.count("hombres")} AS male, {sql.count("mujeres")} AS female, {sql.FILE_YEAR} AS ref_year,
           {has_invalid_number} OR ref_year IS NULL AS quarantined,
           line_no = min(line_no) OVER (PARTITION BY country_id, file_name) AS is_first
    FROM {source} WHERE {sql.IS_POPULATION_FILE}"""


def clean_population_sql(source: str, *, repairs: bool) -> str:
    """Build a query that cleans the population files in `source` into staging rows."""
    province_code = sql.deflated("code") if repairs else "code"
    mun_number = (
        sql.repair_municipality_number("number", "ref_year") if repairs else "number"
    )
    return f"""
    SELECT country_id, file_name, line_no, {sql.normalize_province_code(province_code)} AS cpro, cpro_name, {mun_number} AS mun_number,
           mun_name, population, male, female, ref_year
    FROM ({parse_population_sql(source)})
    WHERE NOT quarantined AND NOT ({repairs} AND is_first) AND code IS NOT NULL AND cpro_name IS NOT NULL
      AND number IS NOT NULL AND mun_name IS NOT NULL AND male IS NOT NULL AND female IS NOT NULL"""


def _impute_sql(
    source: str,
    observed_expr: str,
    excluded_labels: str,
    extra_group_col: str = "label",
) -> str:
    return f"""
    WITH kept AS (
        SELECT * EXCLUDE (total), {sql.strip("provincias")} AS label, {observed_expr} AS observed
        FROM {source} WHERE lower({sql.strip("provincias")}) NOT IN ({excluded_labels})
    ), by_group AS (
        SELECT *, coalesce(observed, IF({extra_group_col} IS NULL, NULL,
                           avg(observed) OVER (PARTITION BY country_id, label, {extra_group_col}))) AS group_filled
        FROM kept
    )
    SELECT *, coalesce(group_filled, favg(group_filled) OVER (PARTITION BY country_id)) AS filled_value FROM by_group"""


def impute_sector_sql(
    source: str, observed_expr: str = sql.parse_integer_measure("total")
) -> str:
    """Build a query that mean-imputes provincial sector rows, adding `observed`, `group_filled` and `filled_value`."""
    return _impute_sql(source, observed_expr, "'total nacional'")


def impute_deaths_sql(source: str) -> str:
    """Build a query that mean-imputes provincial deaths rows, adding `observed`, `group_filled` and `filled_value`."""
    return _impute_sql(
        source,
        sql.parse_integer_measure("total"),
        "'nacional', 'extranjero'",
        "causa_de_muerte",
    )


def yearly_mean_sql(quarterly_sql: str, share_expr: str) -> str:
    """Build a query that averages `share_expr` by province, sector and year."""
    return f"""
    SELECT country_id, cpro, cpro_name, sector_economico AS economic_sector, ref_year, avg({share_expr}) AS total
    FROM (SELECT *, {sql.split_province_label("label")}, {sql.extract_quarter_part("periodo", 1)} AS ref_year FROM ({quarterly_sql}))
    WHERE cpro IS NOT NULL AND sector_economico IS NOT NULL AND ref_year IS NOT NULL
    GROUP BY ALL"""


def clean_sector_sql(source: str) -> str:
    """Build a query that cleans the sector table `source` into staging rows."""
    return yearly_mean_sql(impute_sector_sql(source), "round_even(filled_value, 0)")


def clean_deaths_sql(source: str) -> str:
    """Build a query that cleans the deaths table `source` into staging rows."""
    return f"""
    SELECT country_id, line_no, sexo AS sex, {sql.integer("periodo")} AS ref_year,
           round_even(filled_value, 0)::BIGINT AS total, {sql.split_province_label("label")},
           {sql.split_death_cause("causa_de_muerte")}
    FROM ({impute_deaths_sql(source)})"""


CLEAN_POPULATION = clean_population_sql("raw_population", repairs=True)
CLEAN_SECTOR = clean_sector_sql("raw_sector")
CLEAN_SECTOR_DECIMAL_COMMA = yearly_mean_sql(
    impute_sector_sql("raw_sector", sql.parse_decimal_measure("total")), "filled_value"
)
CLEAN_DEATHS = clean_deaths_sql("raw_deaths")

_HAS_INVALID_CODES = f"({sql.is_unreadable('codauto')} OR {sql.is_unreadable('cpro')})"
COUNTRIES_WITH_USABLE_LOOKUP = f"SELECT country_id FROM raw_geography GROUP BY 1 HAVING NOT bool_or({_HAS_INVALID_CODES})"

CLEAN_GEOGRAPHY = f"""
SELECT country_id, line_no, {sql.count("codauto")} AS codauto, {sql.remove_punctuation("codauto_name")} AS codauto_name,
       {sql.normalize_province_code("code")} AS cpro, {sql.remove_punctuation("cpro_name")} AS cpro_name
FROM (SELECT *, {sql.count("cpro")} AS code FROM raw_geography WHERE NOT {_HAS_INVALID_CODES})"""


def _dataset_counts_sql(dataset: str, clean_sql: str) -> str:
    return f"""
    SELECT country_id, '{dataset}' AS dataset, raw_rows, staged_rows, null_cells
    FROM (SELECT country_id, count(*) AS raw_rows FROM raw_{dataset} GROUP BY 1)
    LEFT JOIN (SELECT country_id, count(*) AS staged_rows, sum(len(cells) - list_count(cells))::BIGINT AS null_cells
               FROM (SELECT country_id, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM ({clean_sql}))
               GROUP BY 1) USING (country_id)"""


_CLEAN_SQL_BY_DATASET = {
    "population": CLEAN_POPULATION,
    "geography": CLEAN_GEOGRAPHY,
    "sector": CLEAN_SECTOR,
    "deaths": CLEAN_DEATHS,
}

TRANSFORM_TO_STAGING = f"""
WITH counts AS ({sql.union_all(*(_dataset_counts_sql(*item) for item in _CLEAN_SQL_BY_DATASET.items()))}
), countries AS (
    SELECT country_id,
           CASE WHEN count(*) < 4 THEN 'missing_input'
                WHEN country_id NOT IN ({COUNTRIES_WITH_USABLE_LOOKUP}) THEN 'stopped'
                WHEN country_id IN (SELECT country_id FROM ({parse_population_sql("raw_population")}) WHERE quarantined)
                THEN 'stopped' ELSE 'staged' END AS status
    FROM counts GROUP BY country_id HAVING bool_or(dataset <> 'geography')
)
SELECT country_id, dataset, status, IF(status = 'staged', raw_rows, NULL) AS raw_rows,
       IF(status = 'staged', coalesce(staged_rows, 0), NULL) AS staged_rows,
       IF(status = 'staged', coalesce(null_cells, 0), NULL) AS null_cells
FROM (SELECT *, unnest({list(_CLEAN_SQL_BY_DATASET)}) AS dataset FROM countries) LEFT JOIN counts USING (country_id, dataset)"""

STAGING_CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({sql.integer("cpro")} AS cpro, nullif(cpro_name, '') AS cpro_name,
                  {sql.label("mun_name")} AS mun_name)
FROM staged_population"""

POPULATION_WITH_LOOKUP = f"""
WITH lookup AS (
    SELECT country_id, cpro, true AS found,
           first(cpro_name ORDER BY cpro_name IS NULL, line_no) AS lookup_name
    FROM ({CLEAN_GEOGRAPHY}) GROUP BY country_id, cpro
), coded AS (
    SELECT *, {sql.normalize_province_code(sql.deflated("code"))} AS cpro
    FROM (SELECT * EXCLUDE (cpro), cpro AS raw_code, {sql.count("cpro")} AS code FROM raw_population)
)
SELECT * FROM coded LEFT JOIN lookup USING (country_id, cpro)"""

IMPUTE_PROVINCE_FROM_LOOKUP = f"""
SELECT country_id, file_name, line_no, cpro, IF(given, {sql.remove_punctuation("provincia")}, lookup_name) AS cpro_name,
       CASE WHEN given THEN 'given' WHEN lookup_name IS NOT NULL THEN 'lookup' ELSE 'none' END AS name_source
FROM (SELECT *, {sql.label("provincia")} <> '' AS given FROM ({POPULATION_WITH_LOOKUP}))"""

# DuckDB computes Levenshtein distance over bytes, so map each character to a single-byte code first.
MATCH_UNPARSED_PROVINCES = f"""
WITH labels AS (
    SELECT country_id, {sql.strip("provincias")} AS province_label, count(*) AS row_count
    FROM (SELECT country_id, provincias FROM raw_deaths UNION ALL SELECT country_id, provincias FROM raw_sector)
    WHERE regexp_matches(province_label, '^[^0-9]')
      AND lower(province_label) NOT IN ('nacional', 'extranjero', 'total nacional')
    GROUP BY ALL
), pairs AS (
    SELECT country_id, province_label, cpro,
           regexp_extract_all(lower({sql.strip(sql.remove_punctuation("province_label"))}), '(?s).') AS a,
           regexp_extract_all(lower({sql.strip(sql.remove_punctuation("cpro_name"))}), '(?s).') AS b
    FROM labels JOIN ({CLEAN_GEOGRAPHY}) USING (country_id) WHERE cpro IS NOT NULL AND cpro_name IS NOT NULL
), measured AS (
    SELECT *, levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''),
                          array_to_string([chr(list_position(alphabet, c)) FOR c IN b], '')) AS edit_distance
    FROM (SELECT *, list_distinct(a || b) AS alphabet FROM pairs)
), nearest AS (
    SELECT * FROM measured WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY country_id, province_label ORDER BY edit_distance, cpro::BIGINT) = 1
)
SELECT country_id, province_label, row_count, cpro, edit_distance
FROM labels LEFT JOIN nearest USING (country_id, province_label)"""
