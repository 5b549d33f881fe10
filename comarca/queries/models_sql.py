"""DuckDB SQL equivalents of the model queries whose results are exactly reproducible."""

from comarca.queries.tables_sql import with_star_ctes

FORECAST_POPULATION_TREND = with_star_ctes("""
SELECT country_id, cpro, mun_number, years_used, IF(abs(slope) < 1e-6, 0, slope) AS yearly_change, forecast_year,
       IF(abs(intercept) < 1e-6, 0, intercept) AS forecast_total
FROM (SELECT country_id, cpro, mun_number, forecast_year, count(*) AS years_used,
             regr_slope(population_total, ref_year - forecast_year) AS slope,
             regr_intercept(population_total, ref_year - forecast_year) AS intercept
      FROM (SELECT *, max(ref_year) OVER (PARTITION BY country_id, cpro, mun_number) + 1 AS forecast_year
            FROM fact_population_municipality)
      GROUP BY ALL HAVING count(*) >= 3)""")

_GROUP_KEY = "country_id, sex, death_cause_code"
_ITERATION_CTES = ", ".join(f"""
    provinces_{iteration} AS (
        SELECT {_GROUP_KEY}, cpro, coalesce(sum(cell) / nullif(sum(factor), 0), 0) AS factor
        FROM known JOIN years_{iteration - 1} USING ({_GROUP_KEY}, ref_year) GROUP BY ALL
    ), years_{iteration} AS (
        SELECT {_GROUP_KEY}, ref_year, coalesce(sum(cell) / nullif(sum(factor), 0), 0) AS factor
        FROM known JOIN provinces_{iteration} USING ({_GROUP_KEY}, cpro) GROUP BY ALL
    )""" for iteration in range(1, 11))

IMPUTE_DEATHS_TWO_WAY = with_star_ctes(
    f"""
WITH known AS MATERIALIZED (
    SELECT {_GROUP_KEY}, cpro, ref_year, greatest(max(total_deaths), 0) AS cell FROM fact_deaths
    WHERE sex IN ('Total', 'Hombres', 'Mujeres') AND death_cause_code <> '' GROUP BY ALL
), years_0 AS (SELECT DISTINCT {_GROUP_KEY}, ref_year, 1::DOUBLE AS factor FROM known), {_ITERATION_CTES}
SELECT {_GROUP_KEY}, cpro, ref_year, provinces_10.factor * years_10.factor AS estimated_deaths
FROM provinces_10 JOIN years_10 USING ({_GROUP_KEY}) ANTI JOIN known USING ({_GROUP_KEY}, cpro, ref_year)"""
)
