WITH rows AS (
  SELECT sheet, row_no, cells FROM workbook_cells
  WHERE path = 'landing/usda/food-spending-2015-2020.xlsx' AND sheet IN ('2018', '2019', '2020')
), hdr AS (
  SELECT sheet, cells AS header FROM rows WHERE row_no = 3
), cells AS (
  SELECT nullif(r.cells[1], '') AS country,
         r.cells[list_position(h.header, 'Consumer expenditures3')] AS total_text,
         r.cells[list_position(h.header, 'Expenditure on food2')] AS food_text
  FROM rows r LEFT JOIN hdr h ON h.sheet = r.sheet WHERE r.row_no > 3
), data AS (
  SELECT country,
         CASE WHEN regexp_full_match(total_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(total_text AS DOUBLE) END AS total_cons_exp,
         CASE WHEN regexp_full_match(food_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(food_text AS DOUBLE) END AS food_exp
  FROM cells
), complete AS (
  SELECT * FROM data WHERE country IS NOT NULL AND total_cons_exp IS NOT NULL AND food_exp IS NOT NULL
), names AS (SELECT DISTINCT country AS name FROM complete), resolved AS (
  SELECT name, iso3, name_short, continent FROM (
    SELECT n.name, c.iso3, c.name_short, c.continent,
           row_number() OVER (PARTITION BY n.name ORDER BY c.priority DESC, c.iso3 ASC) AS rn
    FROM names n JOIN country_codes c ON regexp_matches(lower(trim(n.name)), c.pattern)) WHERE rn = 1
), pooled AS (
  SELECT d.country, coalesce(r.iso3, 'not found') AS iso_code, coalesce(r.continent, 'not found') AS continent,
         sum(d.food_exp) AS food_exp, sum(d.total_cons_exp) AS total_cons_exp
  FROM complete d LEFT JOIN resolved r ON r.name = d.country
  GROUP BY ALL
), weo_long AS (
  SELECT iso AS iso_code, weo_subject_code AS indicator, subject_descriptor AS indicator_name,
         units, scale, CAST(substr(col, 2) AS INTEGER) AS year,
         CASE WHEN regexp_full_match(replace(replace(cell, ',', ''), '-', ''), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
              THEN CAST(replace(replace(cell, ',', ''), '-', '') AS DOUBLE) END AS value
  FROM (SELECT * EXCLUDE (weo_country_code, country, subject_notes, country_series_notes, estimates_start_after) FROM weo_extract)
        UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS('^y[0-9]{4}$')))
), as_of AS (
  SELECT indicator, iso_code, year, value FROM (
    SELECT *, rank() OVER (PARTITION BY indicator, iso_code ORDER BY year DESC) AS rk
    FROM weo_long WHERE value IS NOT NULL AND year BETWEEN 2018 AND 2022) WHERE rk = 1
), gdp AS (
  SELECT iso_code, max(value) FILTER (WHERE indicator = 'NGDPD') * 1e9 AS gdp,
         max(value) FILTER (WHERE indicator = 'NGDPDPC') AS gdp_per_capita
  FROM as_of WHERE indicator IN ('NGDPD', 'NGDPDPC') GROUP BY iso_code
), income AS (
  SELECT code, income_group FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY row_no DESC) AS rn
    FROM income_groups WHERE income_group IS NOT NULL AND code IS NOT NULL) WHERE rn = 1
)
SELECT p.*, CASE WHEN p.total_cons_exp <> 0 THEN 100 * p.food_exp / p.total_cons_exp END AS avg_share,
       g.gdp_per_capita, i.income_group AS income_level, CASE WHEN i.income_group IN ('Low income', 'Lower middle income') THEN 'Low/lower middle income'
            WHEN i.income_group IN ('High income', 'Upper middle income') THEN 'High/higher middle income'
            ELSE i.income_group END AS income_level_agg
FROM pooled p LEFT JOIN gdp g ON g.iso_code = p.iso_code LEFT JOIN income i ON i.code = p.iso_code
