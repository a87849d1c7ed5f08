WITH long AS (
  SELECT series, economy, col, value
  FROM (FROM wdi_extract UNPIVOT (value FOR col IN (COLUMNS('^y[0-9]{4}$')))) WHERE economy IN (SELECT iso3 FROM country_codes)
), paired AS (
  SELECT o.series, o.value AS x, s.value AS y
  FROM long o JOIN long s ON s.economy = o.economy AND s.col = o.col AND s.series = 'SH.STA.STNT.ME.ZS'
  WHERE o.series <> 'SH.STA.STNT.ME.ZS'
)
SELECT series, count(*) AS pairs, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired GROUP BY series
