WITH d AS (
  SELECT DISTINCT * FROM fao_fertilizer WHERE year IN (2017, 2018, 2019)
), m AS (
  SELECT CASE area WHEN 'China, mainland' THEN 'China' WHEN 'China, Taiwan Province of' THEN 'Taiwan' ELSE area END AS area,
         item AS fertiliser,
         avg(value) FILTER (WHERE element = 'Agricultural Use') AS ag_use,
         avg(value) FILTER (WHERE element = 'Export Quantity') AS export_quantity,
         avg(value) FILTER (WHERE element = 'Import Quantity') AS import_quantity,
         avg(value) FILTER (WHERE element = 'Export Value') AS export_value,
         avg(value) FILTER (WHERE element = 'Import Value') AS import_value,
         avg(value) FILTER (WHERE element = 'Production') AS production
  FROM d GROUP BY d.area, d.item
), names AS (SELECT DISTINCT area AS name FROM m), resolved AS (
  SELECT name, iso3, name_short, continent FROM (
    SELECT n.name, c.iso3, c.name_short, c.continent,
           row_number() OVER (PARTITION BY n.name ORDER BY c.priority DESC, c.iso3 ASC) AS rn
    FROM names n JOIN country_codes c ON regexp_matches(lower(trim(n.name)), c.pattern)) WHERE rn = 1
), calc AS (
  SELECT m.*, r.name_short, r.iso3, r.continent,
         import_quantity - export_quantity AS net,
         CASE WHEN import_quantity - export_quantity < 0 THEN 0 ELSE import_quantity - export_quantity END AS adj
  FROM m LEFT JOIN resolved r ON r.name = m.area
), balance AS (
  SELECT area, fertiliser, coalesce(name_short, 'not found') AS country,
         coalesce(iso3, 'not found') AS iso_code, coalesce(continent, 'not found') AS continent,
         coalesce(ag_use, 0) AS ag_use, coalesce(export_quantity, 0) AS export_quantity,
         coalesce(import_quantity, 0) AS import_quantity, coalesce(export_value, 0) AS export_value,
         coalesce(import_value, 0) AS import_value, coalesce(production, 0) AS production,
         coalesce(net, 0) AS net_import_quantity, coalesce(adj, 0) AS net_import_quantity_adj,
         least(coalesce(CASE WHEN ag_use <> 0 THEN 100 * adj / ag_use END, 0), 100) AS dependence
  FROM calc
)
SELECT * FROM balance
