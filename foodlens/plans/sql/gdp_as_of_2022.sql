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
)
SELECT * FROM gdp
