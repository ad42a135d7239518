, ph AS (
  SELECT k.brand, k.date, k.hour, k.product_id, COALESCE(t.product_title, s.product_title, 'Unknown') AS product_title,
         COALESCE(t.sessions, 0) AS sessions, COALESCE(t.sessions_with_cart_additions, 0) AS atc,
         COALESCE(s.orders, 0) AS orders, COALESCE(s.units_sold, 0) AS units_sold, COALESCE(s.total_sales, 0) AS total_sales
  FROM (SELECT brand, date, hour, product_id FROM traffic UNION SELECT brand, date, hour, product_id FROM sales) k
  LEFT JOIN traffic t USING (brand, date, hour, product_id) LEFT JOIN sales s USING (brand, date, hour, product_id)
), g AS (
  SELECT brand, date, product_id, max(product_title) AS product_title, sum(sessions) AS S, sum(atc) AS C,
         sum(orders) AS O, sum(units_sold) AS units_sold, sum(total_sales) AS total_sales
  FROM ph GROUP BY brand, date, product_id
)
SELECT brand, date, product_id, product_title, CAST(S AS BIGINT) AS sessions, CAST(C AS BIGINT) AS sessions_with_cart_additions,
       CAST(O AS BIGINT) AS orders, CAST(units_sold AS BIGINT) AS units_sold, CAST(total_sales AS DECIMAL(18,2)) AS total_sales,
       CAST(CAST(CASE WHEN S > 0 THEN (2 * CAST(C AS HUGEINT) * 1000000 + S) // (2 * S) ELSE 0 END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS add_to_cart_rate, CAST(CAST(CASE WHEN S > 0 THEN (2 * CAST(O AS HUGEINT) * 1000000 + S) // (2 * S) ELSE 0 END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS cvr
FROM g
