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
