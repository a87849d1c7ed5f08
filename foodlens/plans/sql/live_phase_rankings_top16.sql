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
), ranked AS (
  SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY value DESC NULLS LAST, iso_code ASC NULLS LAST) AS rank,
         country_name AS country, value, strftime(from_date, '%b %Y') AS period_start,
         strftime(to_date, '%b %Y') AS period_end, source
  FROM (
    SELECT 'phase_2' AS measure, iso_code, country_name, phase_2 AS value, from_date, to_date, source FROM latest
    UNION ALL SELECT 'phase_3' AS measure, iso_code, country_name, phase_3 AS value, from_date, to_date, source FROM latest
    UNION ALL SELECT 'phase_4' AS measure, iso_code, country_name, phase_4 AS value, from_date, to_date, source FROM latest
    UNION ALL SELECT 'phase_5' AS measure, iso_code, country_name, phase_5 AS value, from_date, to_date, source FROM latest
    UNION ALL SELECT 'phase_3plus' AS measure, iso_code, country_name, phase_3plus AS value, from_date, to_date, source FROM latest
  )
)
SELECT measure, CAST(rank AS INTEGER) AS rank, country, value, period_start, period_end, source
FROM ranked WHERE rank <= 16 AND value IS NOT NULL AND value > 0
