, byd AS (
  SELECT brand, date, count(*) AS n, count(*) FILTER (WHERE atc) AS a FROM cs GROUP BY ALL
), grid AS (
  SELECT u.brand, CAST(d AS DATE) AS date
  FROM usable u, range(DATE '2026-03-02', DATE '2026-04-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
), sal AS (
  SELECT brand, created_dt AS date, count(DISTINCT order_id) AS O,
         sum(greatest(COALESCE(line_item_quantity, 0), 0)) AS units_sold,
         round(sum(COALESCE(line_item_price, 0) * greatest(COALESCE(line_item_quantity, 0), 0)
                   - COALESCE(line_item_total_discount, 0)), 2) AS net_sales
  FROM lines WHERE order_id IS NOT NULL AND created_dt IS NOT NULL GROUP BY ALL
), j AS (
  SELECT g.brand, g.date, COALESCE(b.n, 0) AS S, COALESCE(b.a, 0) AS C, COALESCE(s.O, 0) AS O,
         COALESCE(s.units_sold, 0) AS units_sold, COALESCE(s.net_sales, 0) AS net_sales
  FROM grid g LEFT JOIN byd b USING (brand, date) LEFT JOIN sal s USING (brand, date)
)
SELECT brand, date, CAST(S AS BIGINT) AS sessions, CAST(C AS BIGINT) AS cart_sessions, CAST(O AS BIGINT) AS orders,
       CAST(units_sold AS BIGINT) AS units_sold, CAST(net_sales AS DECIMAL(18,2)) AS net_sales,
       CAST(CAST(CASE WHEN S > 0 THEN (2 * CAST(C AS HUGEINT) * 1000000 + S) // (2 * S) ELSE 0 END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS add_to_cart_pct,
       CAST(CAST(CASE WHEN S > 0 THEN (2 * CAST(O AS HUGEINT) * 1000000 + S) // (2 * S) ELSE 0 END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS conversion_pct
FROM j
