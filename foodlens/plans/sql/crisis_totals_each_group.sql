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
, income AS (
  SELECT code, income_group FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY row_no DESC) AS rn
    FROM income_groups WHERE income_group IS NOT NULL AND code IS NOT NULL) WHERE rn = 1
), long AS (
  SELECT phase, value, c.continent, i.income_group AS income_level
  FROM (FROM latest UNPIVOT INCLUDE NULLS (value FOR phase IN (phase_1, phase_2, phase_3, phase_4, phase_5, phase_3plus))) l
  LEFT JOIN country_codes c ON c.iso3 = l.iso_code LEFT JOIN income i ON i.code = l.iso_code
)
SELECT phase, grouping(continent) = 0 AS by_continent, grouping(income_level) = 0 AS by_income, continent, income_level,
       CAST(sum(value) AS BIGINT) AS people, count(*) FILTER (WHERE value > 0) AS countries
FROM long GROUP BY GROUPING SETS ((phase, continent, income_level), (phase, continent), (phase, income_level), (phase))
