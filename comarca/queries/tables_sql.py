"""DuckDB SQL equivalents of the star schema tables."""

from comarca.queries.sql_terms import integer, label


def build_star_ctes(layer: str = "staged", population_order: str = "line_no") -> str:
    """Return the CTE list that defines the ten star schema tables over the `layer`_* source tables."""
    return f"""
    geography AS (
        SELECT country_id, line_no, codauto, {label("codauto_name")} AS codauto_name, {integer("cpro")} AS cpro,
               {label("cpro_name")} AS cpro_name
        FROM {layer}_geography
    ), residents AS (
        SELECT * REPLACE ({integer("cpro")} AS cpro, {label("mun_name")} AS mun_name) FROM {layer}_population
    ), sector AS (
        SELECT country_id, {integer("cpro")} AS cpro, ref_year, {label("economic_sector")} AS economic_sector, total
        FROM {layer}_sector
    ), deaths AS (
        SELECT country_id, line_no, {integer("cpro")} AS cpro, ref_year, {label("sex")} AS sex, total,
               {label("death_cause_code")} AS death_cause_code, {label("death_cause_name")} AS death_cause_name
        FROM {layer}_deaths
    ), dim_autonomy AS (
        SELECT DISTINCT country_id, codauto, codauto_name FROM geography WHERE codauto IS NOT NULL
    ), dim_province AS (
        SELECT country_id, cpro, codauto, cpro_name FROM geography WHERE cpro IS NOT NULL AND codauto IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY country_id, cpro ORDER BY line_no) = 1
    ), dim_time AS (
        SELECT * FROM (SELECT country_id, ref_year FROM residents UNION SELECT country_id, ref_year FROM sector
                       UNION SELECT country_id, ref_year FROM deaths)
        WHERE ref_year IS NOT NULL
    ), dim_sex AS (
        SELECT DISTINCT country_id, sex FROM deaths
    ), dim_death_cause AS (
        SELECT country_id, death_cause_code, death_cause_name FROM deaths
        QUALIFY row_number() OVER (PARTITION BY country_id, death_cause_code ORDER BY line_no) = 1
    ), dim_economic_sector AS (
        SELECT DISTINCT country_id, economic_sector FROM sector
    ), dim_municipality AS (
        SELECT country_id, cpro, mun_number, mun_name FROM residents WHERE cpro IS NOT NULL AND mun_number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY country_id, cpro, mun_number ORDER BY {population_order}) = 1
    ), fact_deaths AS (
        SELECT country_id, cpro, ref_year, sex, death_cause_code, total AS total_deaths FROM deaths
        WHERE cpro IS NOT NULL AND ref_year IS NOT NULL AND total IS NOT NULL
    ), fact_economic_sector AS (
        SELECT country_id, cpro, ref_year, economic_sector, total AS total_value FROM sector
        WHERE cpro IS NOT NULL AND ref_year IS NOT NULL AND isfinite(total)
    ), complete_residents AS (
        SELECT * FROM residents
        WHERE cpro IS NOT NULL AND mun_number IS NOT NULL AND ref_year IS NOT NULL
          AND population IS NOT NULL AND male IS NOT NULL AND female IS NOT NULL
    ), fact_population_municipality AS (
        SELECT country_id, cpro, mun_number, ref_year,
               max(population) AS population_total, max(male) AS male_total, max(female) AS female_total
        FROM complete_residents GROUP BY ALL
    )"""


def with_star_ctes(statement: str) -> str:
    """Wrap a statement with the star schema CTEs so it can reference the ten tables by name."""
    return f"WITH {build_star_ctes()}\nSELECT * FROM ({statement})"


DIM_AUTONOMY = with_star_ctes("FROM dim_autonomy")
DIM_PROVINCE = with_star_ctes("FROM dim_province")
DIM_TIME = with_star_ctes("FROM dim_time")
DIM_SEX = with_star_ctes("FROM dim_sex")
DIM_DEATH_CAUSE = with_star_ctes("FROM dim_death_cause")
DIM_ECONOMIC_SECTOR = with_star_ctes("FROM dim_economic_sector")
DIM_MUNICIPALITY = with_star_ctes("FROM dim_municipality")
FACT_DEATHS = with_star_ctes("FROM fact_deaths")
FACT_ECONOMIC_SECTOR = with_star_ctes("FROM fact_economic_sector")
FACT_POPULATION_MUNICIPALITY = with_star_ctes("FROM fact_population_municipality")
