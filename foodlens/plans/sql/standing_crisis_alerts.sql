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
), per_fetch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, iso_code ORDER BY year DESC NULLS FIRST,
           to_date DESC NULLS FIRST, pos DESC) AS rn
    FROM typed) WHERE rn = 1
)
, readings AS (
  SELECT iso_code, fetch_id, fetched_at, phase_3plus,
         lag(phase_3plus) OVER w AS previous_3plus, lead(fetched_at) OVER w AS following
  FROM per_fetch WHERE iso_code IS NOT NULL AND phase_3plus IS NOT NULL
  WINDOW w AS (PARTITION BY iso_code ORDER BY fetched_at, fetch_id)
)
SELECT iso_code, 'jump' AS alert, fetch_id, fetched_at, phase_3plus, previous_3plus
FROM readings WHERE phase_3plus > 1.5 * previous_3plus
UNION ALL
SELECT iso_code, 'silence', fetch_id, fetched_at, phase_3plus, previous_3plus
FROM readings WHERE coalesce(following, (SELECT max(fetched_at) FROM rec)) > fetched_at + INTERVAL 60 DAYS
