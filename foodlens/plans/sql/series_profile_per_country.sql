WITH weo_long AS (
  SELECT iso AS iso_code, weo_subject_code AS indicator, subject_descriptor AS indicator_name,
         units, scale, CAST(substr(col, 2) AS INTEGER) AS year,
         CASE WHEN regexp_full_match(replace(replace(cell, ',', ''), '-', ''), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
              THEN CAST(replace(replace(cell, ',', ''), '-', '') AS DOUBLE) END AS value
  FROM (SELECT * EXCLUDE (weo_country_code, country, subject_notes, country_series_notes, estimates_start_after) FROM weo_extract)
        UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS('^y[0-9]{4}$')))
), as_of AS (
  SELECT indicator, iso_code, year, value FROM (
    SELECT *, rank() OVER (PARTITION BY indicator, iso_code ORDER BY year DESC) AS rk
    FROM weo_long WHERE value IS NOT NULL AND year BETWEEN 2018 AND 2022) WHERE rk = 1
), gdp AS (
  SELECT iso_code, max(value) FILTER (WHERE indicator = 'NGDPD') * 1e9 AS gdp,
         max(value) FILTER (WHERE indicator = 'NGDPDPC') AS gdp_per_capita
  FROM as_of WHERE indicator IN ('NGDPD', 'NGDPDPC') GROUP BY iso_code
), long AS (
  SELECT series, economy AS iso_code, country_name, CAST(substr(col, 2) AS INTEGER) AS year, value
  FROM wdi_extract UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^y[0-9]{4}$')))
), latest AS (
  SELECT series, iso_code, country_name, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series, iso_code ORDER BY year DESC) AS rn
    FROM long WHERE value IS NOT NULL) WHERE rn = 1
), income AS (
  SELECT code, income_group FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY row_no DESC) AS rn
    FROM income_groups WHERE income_group IS NOT NULL AND code IS NOT NULL) WHERE rn = 1
)
SELECT l.series, l.iso_code, l.country_name, l.year, l.value, c.continent,
       i.income_group AS income_level, CASE WHEN i.income_group IN ('Low income', 'Lower middle income') THEN 'Low/lower middle income'
            WHEN i.income_group IN ('High income', 'Upper middle income') THEN 'High/higher middle income'
            ELSE i.income_group END AS income_level_agg, g.gdp_per_capita
FROM latest l JOIN country_codes c ON c.iso3 = l.iso_code
LEFT JOIN income i ON i.code = l.iso_code
LEFT JOIN gdp g ON g.iso_code = l.iso_code
