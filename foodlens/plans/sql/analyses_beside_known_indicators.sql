WITH rec AS (
  SELECT DISTINCT ON (fetch_id, pos) * FROM analysis_records
), flat AS (
  SELECT r.fetch_id, r.pos, r.fetched_at,
         coalesce(c.iso3, upper(trim(r.country))) AS iso_code,
         coalesce(c.name_short, upper(trim(r.country))) AS country_name,
         r.phases[1].population AS phase_1, r.phases[2].population AS phase_2,
         r.phases[3].population AS phase_3, r.phases[4].population AS phase_4,
         r.phases[5].population AS phase_5,
         CAST(try_strptime(r."from", '%b %Y') AS DATE) AS from_date,
         CAST(try_strptime(r."to", '%b %Y') AS DATE) AS to_date,
         r.year,
         CASE WHEN contains(r.title, 'Acute') THEN 'IPC' ELSE 'CH' END AS source
  FROM rec r LEFT JOIN country_codes c ON c.iso2 = upper(trim(r.country))
), typed AS (
  SELECT *, phase_3 + phase_4 + phase_5 AS phase_3plus FROM flat
), newest AS (
  SELECT DISTINCT ON (r.analysis_id) r.analysis_id, t.iso_code, t.year, t.phase_3plus
  FROM typed t JOIN rec r ON r.fetch_id = t.fetch_id AND r.pos = t.pos
  ORDER BY r.analysis_id, t.fetched_at DESC, t.fetch_id DESC, t.pos DESC
), weo_long AS (
  SELECT iso AS iso_code, weo_subject_code AS indicator, subject_descriptor AS indicator_name,
         units, scale, CAST(substr(col, 2) AS INTEGER) AS year,
         CASE WHEN regexp_full_match(replace(replace(cell, ',', ''), '-', ''), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
              THEN CAST(replace(replace(cell, ',', ''), '-', '') AS DOUBLE) END AS value
  FROM (SELECT * EXCLUDE (weo_country_code, country, subject_notes, country_series_notes, estimates_start_after) FROM weo_extract)
        UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS('^y[0-9]{4}$')))
), gdp AS (
  SELECT iso_code, year, max(value) AS gdp_per_capita FROM weo_long
  WHERE indicator = 'NGDPDPC' AND value IS NOT NULL AND year >= 2018 GROUP BY ALL
), stunting AS (
  SELECT economy, CAST(substr(col, 2) AS INTEGER) AS year, value
  FROM (FROM wdi_extract UNPIVOT (value FOR col IN (COLUMNS('^y[0-9]{4}$')))) WHERE series = 'SH.STA.STNT.ME.ZS'
)
SELECT n.*, (SELECT arg_max(s.value, s.year) FROM stunting s WHERE s.economy = n.iso_code AND s.year <= n.year) AS stunting,
       (SELECT max(s.year) FROM stunting s WHERE s.economy = n.iso_code AND s.year <= n.year) AS stunting_year,
       (SELECT arg_max(g.gdp_per_capita, g.year) FROM gdp g WHERE g.iso_code = n.iso_code AND g.year <= n.year) AS gdp_per_capita
FROM newest n
