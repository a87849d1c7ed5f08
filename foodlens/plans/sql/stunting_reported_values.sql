WITH long AS (
  SELECT series, economy AS iso_code, country_name, CAST(substr(col, 2) AS INTEGER) AS year, value
  FROM wdi_extract UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^y[0-9]{4}$')))
)
SELECT iso_code, country_name, year, value FROM long
WHERE series = 'SH.STA.STNT.ME.ZS' AND value IS NOT NULL
