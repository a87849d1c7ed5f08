WITH names AS (
  SELECT DISTINCT name FROM (
    SELECT area AS name FROM fao_fertilizer
    UNION ALL SELECT area FROM fao_food_security
    UNION ALL SELECT cells[1] FROM workbook_cells
      WHERE path = 'landing/usda/food-spending-2015-2020.xlsx' AND sheet IN ('2018', '2019', '2020') AND row_no > 3
  ) WHERE name IS NOT NULL
), resolved AS (
  SELECT name, iso3, name_short, continent FROM (
    SELECT n.name, c.iso3, c.name_short, c.continent,
           row_number() OVER (PARTITION BY n.name ORDER BY c.priority DESC, c.iso3 ASC) AS rn
    FROM names n JOIN country_codes c ON regexp_matches(lower(trim(n.name)), c.pattern)) WHERE rn = 1
)
SELECT n.name, r.iso3, r.name_short, r.continent, r.iso3 IS NOT NULL AS matched
FROM names n LEFT JOIN resolved r ON r.name = n.name
