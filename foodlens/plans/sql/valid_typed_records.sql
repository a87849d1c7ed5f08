WITH rec AS (
  SELECT DISTINCT ON (fetch_id, pos) * FROM analysis_records
), flat AS (
  SELECT r.fetch_id, r.pos, r.fetched_at, r.analysis_id, r.landed_at, r.condition, r.country AS country_raw, len(r.phases) AS n_phases,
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
)
SELECT fetch_id, pos, analysis_id, fetched_at, landed_at, iso_code, country_name, phase_1, phase_2, phase_3, phase_4, phase_5, phase_3plus, from_date, to_date, year, condition, source
FROM typed
WHERE country_raw IS NOT NULL AND trim(country_raw) <> '' AND from_date IS NOT NULL
  AND to_date IS NOT NULL AND n_phases = 5
