WITH payloads AS (
  SELECT DISTINCT ON (payload_id) * FROM projection_payloads WHERE request_year BETWEEN 2022 AND 2022
), elements AS (
  SELECT p.*, i AS record_pos, json_extract(p.body, '$[' || i || ']') AS el
  FROM payloads p, range(CASE WHEN json_valid(p.body) AND json_type(p.body) = 'ARRAY' THEN CAST(json_array_length(p.body) AS BIGINT) ELSE 0 END) t(i)
), objects AS (
  SELECT * FROM elements WHERE json_type(el) = 'OBJECT'
)
SELECT payload_id, CAST(record_pos AS INTEGER) AS record_pos, el->>'country' AS country, indicator, el->>indicator AS value
FROM objects, (VALUES ('projected_period_dates'), ('population'), ('phase1_population_projected'), ('phase2_population_projected'), ('phase3_population_projected'), ('phase4_population_projected'), ('phase5_population_projected')) v(indicator)
