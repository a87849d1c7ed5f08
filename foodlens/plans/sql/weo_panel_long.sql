WITH weo_long AS (
  SELECT iso AS iso_code, weo_subject_code AS indicator, subject_descriptor AS indicator_name,
         units, scale, CAST(substr(col, 2) AS INTEGER) AS year,
         CASE WHEN regexp_full_match(replace(replace(cell, ',', ''), '-', ''), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
              THEN CAST(replace(replace(cell, ',', ''), '-', '') AS DOUBLE) END AS value
  FROM (SELECT * EXCLUDE (weo_country_code, country, subject_notes, country_series_notes, estimates_start_after) FROM weo_extract)
        UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS('^y[0-9]{4}$')))
)
SELECT * FROM weo_long
