WITH long AS (
  SELECT series, economy AS iso_code, country_name, CAST(substr(col, 2) AS INTEGER) AS year, value
  FROM wdi_extract UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^y[0-9]{4}$')))
), latest AS (
  SELECT series, iso_code, country_name, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series, iso_code ORDER BY year DESC) AS rn
    FROM long WHERE value IS NOT NULL) WHERE rn = 1
), shapes AS (
  SELECT shape AS flourish_geom, code AS iso_code FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY row_no) AS rn
    FROM map_shapes WHERE row_no <> 0) WHERE rn = 1
)
SELECT s.flourish_geom, s.iso_code, l.country_name, l.year, l.value
FROM shapes s LEFT JOIN (SELECT * FROM latest WHERE series = 'SH.STA.STNT.ME.ZS') l
  ON l.iso_code = s.iso_code
