"""DuckDB SQL equivalents of each streaming job's final output after all input has been processed."""

from comarca.queries.loads_sql import POPULATION_UPSERT
from comarca.queries.tables_sql import with_star_ctes
from comarca.queries.transform_sql import CLEAN_POPULATION

STREAM_POPULATION_FILES = f"""
SELECT country_id, file_name, ref_year, count(*) AS staged_rows, sum(population)::BIGINT AS population_sum,
       sum(male)::BIGINT AS male_sum, sum(female)::BIGINT AS female_sum
FROM ({CLEAN_POPULATION}) GROUP BY ALL"""

STREAM_POPULATION_FACT = with_star_ctes("""
SELECT country_id, cpro, mun_number, ref_year, max(population) AS population_total, max(male) AS male_total,
       max(female) AS female_total, count(*) AS source_rows
FROM complete_residents GROUP BY ALL""")

STREAM_POPULATION_UPSERT = f"SELECT * EXCLUDE (outcome) FROM ({POPULATION_UPSERT})"

STREAM_DEATHS_DASHBOARD = with_star_ctes("""
SELECT country_id, codauto, ref_year, death_cause_code, sex, sum(total_deaths)::BIGINT AS total_deaths,
       count(*) AS fact_rows
FROM fact_deaths JOIN dim_province USING (country_id, cpro) GROUP BY ALL""")

STREAM_UPDATE_MONITOR = with_star_ctes("""
SELECT country_id, published_at::DATE AS published_day, count(DISTINCT update_id) AS updates,
       count(*) - count(DISTINCT update_id) AS redeliveries,
       count(DISTINCT update_id) FILTER (received_at > published_at + INTERVAL 24 HOURS) AS late_updates,
       count(DISTINCT update_id) FILTER (mun_name IS NULL) AS unknown_updates
FROM population_updates LEFT JOIN dim_municipality USING (country_id, cpro, mun_number)
WHERE published_at IS NOT NULL GROUP BY ALL""")
