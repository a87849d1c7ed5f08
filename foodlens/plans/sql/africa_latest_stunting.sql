WITH long AS (
  SELECT series, economy AS iso_code, country_name, CAST(substr(col, 2) AS INTEGER) AS year, value
  FROM wdi_extract UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^y[0-9]{4}$')))
), latest AS (
  SELECT series, iso_code, country_name, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series, iso_code ORDER BY year DESC) AS rn
    FROM long WHERE value IS NOT NULL) WHERE rn = 1
)
SELECT iso_code, country_name, year, value FROM latest
WHERE series = 'SH.STA.STNT.ME.ZS'
  AND iso_code IN (SELECT iso3 FROM country_codes WHERE continent IN ('Africa'))
