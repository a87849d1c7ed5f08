WITH shown AS (
  SELECT DISTINCT ON (analysis_id, fetch_id) analysis_id, fetch_id, fetched_at,
         phases[1].population AS phase_1, phases[2].population AS phase_2, phases[3].population AS phase_3,
         phases[4].population AS phase_4, phases[5].population AS phase_5
  FROM analysis_records ORDER BY analysis_id, fetch_id, pos DESC
), marked AS (
  SELECT *, row_number() OVER w = 1
         OR phase_1 IS DISTINCT FROM lag(phase_1) OVER w OR phase_2 IS DISTINCT FROM lag(phase_2) OVER w
         OR phase_3 IS DISTINCT FROM lag(phase_3) OVER w OR phase_4 IS DISTINCT FROM lag(phase_4) OVER w
         OR phase_5 IS DISTINCT FROM lag(phase_5) OVER w AS is_new
  FROM shown WINDOW w AS (PARTITION BY analysis_id ORDER BY fetched_at, fetch_id)
), numbered AS (
  SELECT *, CAST(sum(CAST(is_new AS INTEGER)) OVER (PARTITION BY analysis_id ORDER BY fetched_at, fetch_id) AS INTEGER) AS version
  FROM marked
), versions AS (
  SELECT analysis_id, version, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS fetches,
         phase_1, phase_2, phase_3, phase_4, phase_5, phase_3 + phase_4 + phase_5 AS phase_3plus
  FROM numbered GROUP BY ALL
)
SELECT *, phase_3plus - lag(phase_3plus) OVER (PARTITION BY analysis_id ORDER BY version) AS change_3plus FROM versions
