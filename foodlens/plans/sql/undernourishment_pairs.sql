WITH clean AS (
  SELECT CASE area WHEN 'China, Taiwan Province of' THEN 'Taiwan' WHEN 'China, mainland' THEN 'China' ELSE area END AS area,
         CASE item WHEN 'China, Taiwan Province of' THEN 'Taiwan' WHEN 'China, mainland' THEN 'China' ELSE item END AS item,
         CASE year WHEN 'China, Taiwan Province of' THEN 'Taiwan' WHEN 'China, mainland' THEN 'China' ELSE year END AS year,
         CASE WHEN regexp_full_match(trim(replace(value, '<', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(value, '<', '')) AS DOUBLE) END AS value,
         nullif(value, '') AS value_text
  FROM fao_food_security
)
SELECT p.area, p.year, p.value AS value_pct, p.value_text AS value_text_pct, m.value AS value_mil, m.value_text AS value_text_mil
FROM (SELECT * FROM clean WHERE item = 'Prevalence of undernourishment (percent) (annual value)') p
JOIN (SELECT * FROM clean WHERE item = 'Number of people undernourished (million) (annual value)') m
  ON p.area = m.area AND p.year = m.year
