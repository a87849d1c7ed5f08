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
), in_force AS (
  SELECT *, CAST(unnest(generate_series(from_date, to_date, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM typed WHERE from_date <= to_date
)
SELECT iso_code, month, country_name, phase_3plus, phase_5, from_date, to_date, source FROM (
  SELECT *, row_number() OVER (PARTITION BY iso_code, month ORDER BY year DESC NULLS FIRST, to_date DESC NULLS FIRST, fetched_at DESC, fetch_id DESC, pos DESC) AS rn FROM in_force) WHERE rn = 1
