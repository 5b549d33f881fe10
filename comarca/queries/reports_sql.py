"""DuckDB SQL equivalents of the exact (non-approximate) report queries."""

from comarca.queries.tables_sql import with_star_ctes

_GEOGRAPHY_JOINS = """
    JOIN dim_province USING (country_id, cpro)
    JOIN (SELECT country_id, codauto, min(codauto_name) AS codauto_name FROM dim_autonomy GROUP BY ALL)
    USING (country_id, codauto)"""
_PROVINCE_TOTALS = """(
    SELECT country_id, cpro, ref_year, sum(population_total)::BIGINT AS population_total,
           sum(male_total)::BIGINT AS male_total, sum(female_total)::BIGINT AS female_total
    FROM fact_population_municipality GROUP BY ALL)"""
_MEAN_SHARES = """(
    SELECT country_id, cpro, ref_year, economic_sector, avg(total_value) AS sector_share
    FROM fact_economic_sector GROUP BY ALL)"""
_DEDUPLICATED_DEATHS = """(
    SELECT country_id, cpro, sex, death_cause_code, ref_year, max(total_deaths) AS total_deaths
    FROM fact_deaths GROUP BY ALL)"""

DEATHS_BY_CAUSE_SEX_AUTONOMY = with_star_ctes(
    f"""
SELECT country_id, codauto, death_cause_code, sex, codauto_name, death_cause_name,
       sum(total_deaths)::BIGINT AS total_deaths
FROM fact_deaths {_GEOGRAPHY_JOINS} JOIN dim_death_cause USING (country_id, death_cause_code) GROUP BY ALL"""
)

SECTOR_SHARE_BY_AUTONOMY = with_star_ctes(f"""
SELECT country_id, codauto, economic_sector, ref_year, codauto_name, avg(total_value) AS mean_share,
       count(DISTINCT cpro) AS provinces
FROM fact_economic_sector {_GEOGRAPHY_JOINS} GROUP BY ALL""")

POPULATION_BY_SEX = with_star_ctes("""
SELECT country_id, ref_year, sum(male_total)::BIGINT AS male_total, sum(female_total)::BIGINT AS female_total,
       sum(population_total)::BIGINT AS population_total, count(*) AS municipalities,
       sum(female_total) / nullif(sum(male_total + female_total), 0) AS female_share
FROM fact_population_municipality GROUP BY ALL""")

STAR_JOIN_DEATHS = with_star_ctes(
    f"""
SELECT country_id, codauto, codauto_name, cpro, cpro_name, ref_year, sex, death_cause_code, death_cause_name,
       total_deaths
FROM fact_deaths {_GEOGRAPHY_JOINS} JOIN dim_death_cause USING (country_id, death_cause_code)"""
)

STAR_JOIN_POPULATION = with_star_ctes(
    f"""
SELECT country_id, cpro, mun_number, ref_year, codauto, codauto_name, cpro_name, mun_name,
       population_total, male_total, female_total
FROM fact_population_municipality {_GEOGRAPHY_JOINS} JOIN dim_municipality USING (country_id, cpro, mun_number)"""
)

POPULATION_HIERARCHY_ROLLUP = with_star_ctes("""
SELECT country_id, ref_year,
       CASE grouping(codauto, cpro, mun_number)
           WHEN 0 THEN 'municipality' WHEN 1 THEN 'province' WHEN 3 THEN 'autonomy' ELSE 'country' END AS geo_level,
       codauto, cpro, mun_number, sum(population_total)::BIGINT AS population_total,
       sum(male_total)::BIGINT AS male_total, sum(female_total)::BIGINT AS female_total, count(*) AS municipalities
FROM fact_population_municipality JOIN dim_province USING (country_id, cpro)
GROUP BY country_id, ref_year, ROLLUP (codauto, cpro, mun_number)""")

_WITH_PREVIOUS_TOTAL = """
    fact_population_municipality
    LEFT JOIN (SELECT country_id, cpro, mun_number, ref_year + 1 AS ref_year, population_total AS previous_total
               FROM fact_population_municipality) USING (country_id, cpro, mun_number, ref_year)"""

POPULATION_YEAR_OVER_YEAR = with_star_ctes(f"""
SELECT country_id, cpro, mun_number, ref_year, population_total, previous_total,
       population_total - previous_total AS total_change, 100 * total_change / nullif(previous_total, 0) AS change_pct
FROM {_WITH_PREVIOUS_TOTAL}""")

LARGEST_MUNICIPALITIES = with_star_ctes(
    """
SELECT country_id, ref_year,
       row_number() OVER (PARTITION BY country_id, ref_year ORDER BY population_total DESC, cpro, mun_number)
           AS size_rank,
       cpro, mun_number, mun_name, population_total,
       population_total / nullif(sum(population_total) OVER (PARTITION BY country_id, ref_year), 0) AS population_share
FROM fact_population_municipality JOIN dim_municipality USING (country_id, cpro, mun_number) QUALIFY size_rank <= 10"""
)

DEPOPULATION_STREAKS = with_star_ctes(
    f"""
WITH years AS (
    SELECT *, max(ref_year) OVER (PARTITION BY country_id, cpro, mun_number) AS last_year FROM {_WITH_PREVIOUS_TOTAL}
), falls AS (
    SELECT *, ref_year - row_number() OVER (PARTITION BY country_id, cpro, mun_number ORDER BY ref_year) AS run
    FROM years WHERE population_total < previous_total
)
SELECT country_id, cpro, mun_number, count(*) AS falling_years, min(ref_year) - 1 AS start_year,
       max(ref_year) AS end_year, max(previous_total) AS start_total, min(population_total) AS end_total,
       max(ref_year) = last_year AS ongoing
FROM falls GROUP BY country_id, cpro, mun_number, run, last_year
QUALIFY row_number() OVER (PARTITION BY country_id, cpro, mun_number ORDER BY count(*) DESC, run DESC) = 1"""
)

POPULATION_CONCENTRATION = with_star_ctes("""
WITH ordered AS (
    SELECT country_id, ref_year, population_total AS x, row_number() OVER ascending AS i,
           sum(population_total) OVER ascending AS running,
           count(*) OVER whole AS n, sum(population_total) OVER whole AS s
    FROM fact_population_municipality WHERE population_total > 0
    WINDOW whole AS (PARTITION BY country_id, ref_year),
           ascending AS (PARTITION BY country_id, ref_year ORDER BY population_total, cpro, mun_number)
)
SELECT country_id, ref_year, n AS municipalities, s::BIGINT AS population_total, median(x) AS median_size,
       sum((2 * i - n - 1) * x::HUGEINT) / (n * s) AS gini, count(*) FILTER (2 * (s - running) < s) AS half_count
FROM ordered GROUP BY country_id, ref_year, n, s""")

MUNICIPALITY_KEY = with_star_ctes(
    """
SELECT country_id, cpro, mun_number, mun_name, IF(fits, printf('%02d%03d', cpro, mun_number), NULL) AS mun_key,
       NOT fits AS rejected
FROM (SELECT *, cpro BETWEEN 0 AND 99 AND mun_number BETWEEN 0 AND 999 AS fits FROM dim_municipality)"""
)

MUNICIPALITY_NAME_HISTORY = with_star_ctes(
    """
WITH yearly AS (
    SELECT * FROM residents
    WHERE cpro IS NOT NULL AND mun_number IS NOT NULL AND ref_year IS NOT NULL AND mun_name <> ''
    QUALIFY row_number() OVER (PARTITION BY country_id, cpro, mun_number, ref_year ORDER BY line_no) = 1
), runs AS (
    SELECT country_id, cpro, mun_number, mun_name, min(ref_year) AS first_year, max(ref_year) AS last_year
    FROM (SELECT *, row_number() OVER (PARTITION BY country_id, cpro, mun_number ORDER BY ref_year)
                  - row_number() OVER (PARTITION BY country_id, cpro, mun_number, mun_name ORDER BY ref_year) AS run
          FROM yearly)
    GROUP BY country_id, cpro, mun_number, mun_name, run
)
SELECT country_id, cpro, mun_number, row_number() OVER versions AS version_no, mun_name, first_year, last_year,
       lead(first_year) OVER versions IS NULL AS is_latest
FROM runs WINDOW versions AS (PARTITION BY country_id, cpro, mun_number ORDER BY first_year)"""
)

MUNICIPALITY_LINEAGE = f"""
WITH RECURSIVE codes AS (
    SELECT country_id, cpro, mun_number, min(first_year) AS first_year, max(last_year) AS last_year,
           arg_min(mun_name, version_no) AS first_name, arg_max(mun_name, version_no) AS last_name
    FROM ({MUNICIPALITY_NAME_HISTORY}) GROUP BY ALL
), links AS (
    SELECT a.country_id, a.cpro, unnest([a.mun_number, b.mun_number]) AS member,
           unnest([b.mun_number, a.mun_number]) AS neighbour
    FROM codes a JOIN codes b ON a.country_id = b.country_id AND a.cpro = b.cpro
                             AND a.last_year + 1 = b.first_year AND a.last_name = b.first_name
), reached AS (
    SELECT country_id, cpro, mun_number AS origin, first_year, last_year, mun_number AS member FROM codes
    UNION
    SELECT country_id, cpro, origin, first_year, last_year, neighbour
    FROM reached JOIN links USING (country_id, cpro, member)
)
SELECT country_id, cpro, member AS mun_number, min(origin) AS lineage_number, count(*) AS lineage_size,
       min(first_year) AS lineage_from, max(last_year) AS lineage_to
FROM reached GROUP BY ALL"""

SECTOR_WORKERS_ESTIMATE = with_star_ctes(
    f"""
SELECT country_id, cpro, mun_number, ref_year, economic_sector, population_total, sector_share,
       population_total * sector_share / 100 AS estimated_workers
FROM fact_population_municipality JOIN {_MEAN_SHARES} USING (country_id, cpro, ref_year)"""
)

WEIGHTED_SECTOR_SHARE = with_star_ctes(f"""
SELECT country_id, ref_year, economic_sector, count(*) AS provinces, sum(population_total)::BIGINT AS population_total,
       weighted_avg(sector_share, population_total) AS weighted_share, avg(sector_share) AS plain_share
FROM {_MEAN_SHARES} JOIN {_PROVINCE_TOTALS} USING (country_id, cpro, ref_year)
WHERE population_total > 0 GROUP BY country_id, ref_year, economic_sector""")

DEATHS_CUBE = with_star_ctes("""
SELECT country_id, codauto, ref_year, sex, death_cause_code, sum(total_deaths)::BIGINT AS total_deaths,
       count(*) AS fact_rows
FROM fact_deaths JOIN dim_province USING (country_id, cpro) WHERE sex <> 'Total' AND death_cause_code <> '001-099'
GROUP BY country_id, CUBE (codauto, ref_year, sex, death_cause_code)""")

PROVINCE_YEAR_SUMMARY = with_star_ctes(f"""
SELECT country_id, cpro, ref_year, population_total, total_deaths,
       1000 * total_deaths / nullif(population_total, 0) AS deaths_per_1000,
       economic_sector AS top_sector, total_value AS top_share
FROM (SELECT country_id, cpro, ref_year FROM fact_deaths
      UNION SELECT country_id, cpro, ref_year FROM fact_economic_sector)
FULL JOIN {_PROVINCE_TOTALS} USING (country_id, cpro, ref_year)
FULL JOIN (FROM {_DEDUPLICATED_DEATHS} WHERE sex = 'Total' AND death_cause_code = '001-099')
    USING (country_id, cpro, ref_year)
FULL JOIN (FROM fact_economic_sector WHERE economic_sector <> 'Total' QUALIFY row_number()
           OVER (PARTITION BY country_id, cpro, ref_year ORDER BY total_value DESC, economic_sector) = 1)
    USING (country_id, cpro, ref_year)""")

DEATH_RATES_BY_AUTONOMY = with_star_ctes(f"""
SELECT country_id, codauto, ref_year, sex, death_cause_code, count(*) AS provinces,
       sum(total_deaths)::BIGINT AS total_deaths, sum(people)::BIGINT AS residents,
       100000 * sum(total_deaths) / sum(people) AS deaths_per_100k
FROM (SELECT *, CASE sex WHEN 'Total' THEN population_total WHEN 'Hombres' THEN male_total
                         WHEN 'Mujeres' THEN female_total END AS people
      FROM {_DEDUPLICATED_DEATHS} JOIN {_PROVINCE_TOTALS} USING (country_id, cpro, ref_year)
      JOIN dim_province USING (country_id, cpro))
WHERE people > 0 GROUP BY ALL""")

LEADING_DEATH_CAUSES = with_star_ctes(
    """
SELECT country_id, codauto, ref_year, sex,
       row_number() OVER (causes ORDER BY total_deaths DESC, death_cause_code) AS cause_rank,
       death_cause_code, death_cause_name, total_deaths,
       total_deaths / nullif(sum(total_deaths) OVER causes, 0) AS cause_share
FROM (SELECT country_id, codauto, ref_year, sex, death_cause_code, sum(total_deaths)::BIGINT AS total_deaths
      FROM fact_deaths JOIN dim_province USING (country_id, cpro)
      WHERE death_cause_code NOT IN ('001-099', '') GROUP BY ALL)
JOIN dim_death_cause USING (country_id, death_cause_code)
WINDOW causes AS (PARTITION BY country_id, codauto, ref_year, sex) QUALIFY cause_rank <= 3"""
)

EXCESS_DEATHS = with_star_ctes(f"""
SELECT *, count(*) OVER baseline AS baseline_years,
       IF(baseline_years >= 3, avg(total_deaths) OVER baseline, NULL) AS expected_deaths,
       total_deaths - expected_deaths AS excess, total_deaths / nullif(expected_deaths, 0) AS excess_ratio
FROM {_DEDUPLICATED_DEATHS}
WINDOW baseline AS (PARTITION BY country_id, cpro, sex, death_cause_code ORDER BY ref_year
                    RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING)""")

SECTOR_MORTALITY_CORRELATION = with_star_ctes(f"""
SELECT ref_year, economic_sector, death_cause_code, count(*) AS provinces,
       CASE WHEN count(*) < 3 OR count(DISTINCT x) = 1 OR count(DISTINCT y) = 1 THEN NULL
            WHEN abs(corr(x, y)) < 1e-9 THEN 0 ELSE corr(x, y) END AS correlation
FROM (SELECT country_id, cpro, ref_year, economic_sector, max(total_value) AS x
      FROM fact_economic_sector WHERE economic_sector <> 'Total' GROUP BY ALL)
JOIN (SELECT *, total_deaths / population_total AS y
      FROM {_DEDUPLICATED_DEATHS} JOIN {_PROVINCE_TOTALS} USING (country_id, cpro, ref_year)
      WHERE sex = 'Total' AND population_total > 0) USING (country_id, cpro, ref_year)
GROUP BY ref_year, economic_sector, death_cause_code""")
