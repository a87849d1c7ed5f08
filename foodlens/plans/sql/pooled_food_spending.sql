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
)
SELECT *, CASE WHEN total_cons_exp <> 0 THEN 100 * food_exp / total_cons_exp END AS avg_share FROM pooled
