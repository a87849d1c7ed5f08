WITH shapes AS (
  SELECT shape AS flourish_geom, code AS iso_code FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY row_no) AS rn
    FROM map_shapes WHERE row_no <> 0) WHERE rn = 1
)
SELECT flourish_geom, iso_code FROM shapes
