WITH parsed AS (
WITH payloads AS (
  SELECT DISTINCT ON (payload_id) * FROM projection_payloads
), elements AS (
  SELECT p.*, i AS record_pos, json_extract(p.body, '$[' || i || ']') AS el
  FROM payloads p, range(CASE WHEN json_valid(p.body) AND json_type(p.body) = 'ARRAY' THEN CAST(json_array_length(p.body) AS BIGINT) ELSE 0 END) t(i)
), objects AS (
  SELECT * FROM elements WHERE json_type(el) = 'OBJECT'
)
SELECT payload_id, CAST(record_pos AS INTEGER) AS record_pos, request_year, request_country, fetched_at,
       el->>'country' AS country, el->>'projected_period_dates' AS projected_period_dates,
       CASE WHEN regexp_full_match(el->>'population', '-?[0-9]{1,18}') THEN CAST(el->>'population' AS BIGINT) END AS population,
       CASE WHEN regexp_full_match(el->>'phase1_population_projected', '-?[0-9]{1,18}') THEN CAST(el->>'phase1_population_projected' AS BIGINT) END AS phase1, CASE WHEN regexp_full_match(el->>'phase2_population_projected', '-?[0-9]{1,18}') THEN CAST(el->>'phase2_population_projected' AS BIGINT) END AS phase2,
       CASE WHEN regexp_full_match(el->>'phase3_population_projected', '-?[0-9]{1,18}') THEN CAST(el->>'phase3_population_projected' AS BIGINT) END AS phase3, CASE WHEN regexp_full_match(el->>'phase4_population_projected', '-?[0-9]{1,18}') THEN CAST(el->>'phase4_population_projected' AS BIGINT) END AS phase4,
       CASE WHEN regexp_full_match(el->>'phase5_population_projected', '-?[0-9]{1,18}') THEN CAST(el->>'phase5_population_projected' AS BIGINT) END AS phase5
FROM objects
), latest_analyses AS (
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
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY iso_code ORDER BY year DESC NULLS FIRST,
           to_date DESC NULLS FIRST, fetched_at DESC, fetch_id DESC, pos DESC) AS rn
    FROM typed) WHERE rn = 1
)
SELECT iso_code, country_name, phase_1, phase_2, phase_3, phase_4, phase_5, phase_3plus, from_date, to_date, source FROM latest
), dated AS (
  SELECT p.*, coalesce(c.iso3, upper(trim(p.country))) AS iso_code,
         coalesce(c.name_short, upper(trim(p.country))) AS country_name,
         CAST(try_strptime(split_part(projected_period_dates, ' - ', 1), '%b %Y') AS DATE) AS projected_from,
         CAST(try_strptime(split_part(projected_period_dates, ' - ', 2), '%b %Y') AS DATE) AS projected_to
  FROM parsed p LEFT JOIN country_codes c ON c.iso2 = upper(trim(p.country))
  WHERE country IS NOT NULL
    AND regexp_full_match(projected_period_dates, '[A-Z][a-z][a-z] [0-9]{4} - [A-Z][a-z][a-z] [0-9]{4}')
), newest AS (
  SELECT DISTINCT ON (iso_code) iso_code, country_name, projected_from, projected_to,
         phase3 + phase4 + phase5 AS projected_3plus
  FROM dated WHERE projected_from IS NOT NULL AND projected_to IS NOT NULL
  ORDER BY iso_code, projected_to DESC, projected_from DESC, fetched_at DESC, payload_id DESC, record_pos DESC
)
SELECT n.*, l.phase_3plus AS current_3plus, l.to_date AS current_to, n.projected_3plus - l.phase_3plus AS change
FROM newest n LEFT JOIN latest_analyses l ON l.iso_code = n.iso_code
