WITH sheet AS (
  SELECT path, row_no, cells FROM price_workbooks WHERE sheet = 'Monthly Prices'
), reports AS (
  SELECT b.path, b.row_no, i AS pos, h.cells[i] AS commodity,
         CAST(strptime(b.cells[1], '%YM%m') AS DATE) AS period, TRY_CAST(b.cells[i] AS DOUBLE) AS price
  FROM sheet b JOIN sheet h ON h.path = b.path AND h.row_no = 5, range(2, 200) t(i)
  WHERE b.row_no >= 8 AND regexp_full_match(b.cells[1], '[0-9]{4}M[0-9]{2}') AND i <= len(b.cells)
    AND regexp_full_match(b.cells[i], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND h.cells[i] <> ''
), once AS (
  SELECT DISTINCT ON (path, commodity, period) * FROM reports ORDER BY path, commodity, period, row_no, pos
), compared AS (
  SELECT *, lag(price) OVER (PARTITION BY commodity, period ORDER BY path) AS before FROM once
)
SELECT commodity, period, arg_max(price, path) AS price, arg_min(price, path) AS first_price,
       count(*) AS workbooks, count(*) FILTER (WHERE price <> before) AS revisions
FROM compared GROUP BY commodity, period
