, ph AS (
  SELECT k.brand, k.date, k.product_id, COALESCE(t.sessions, 0) AS sessions, COALESCE(s.orders, 0) AS orders,
         COALESCE(s.units_sold, 0) AS units_sold, COALESCE(s.total_sales, 0) AS total_sales
  FROM (SELECT brand, date, hour, product_id FROM traffic UNION SELECT brand, date, hour, product_id FROM sales) k
  LEFT JOIN traffic t USING (brand, date, hour, product_id) LEFT JOIN sales s USING (brand, date, hour, product_id)
), daily AS (
  SELECT brand, date, product_id, sum(sessions) AS sessions, sum(orders) AS orders, sum(units_sold) AS units_sold,
         sum(total_sales) AS total_sales
  FROM ph GROUP BY ALL
), types AS (
  SELECT brand, product_id,
         (array_agg(product_type ORDER BY last_synced_at DESC NULLS LAST, landing_page_path DESC))[1] AS product_type
  FROM mapping WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT d.brand, d.date, COALESCE(t.product_type, 'Unknown') AS product_type, CAST(count(DISTINCT d.product_id) AS BIGINT) AS products,
       CAST(sum(d.sessions) AS BIGINT) AS sessions, CAST(sum(d.orders) AS BIGINT) AS orders,
       CAST(sum(d.units_sold) AS BIGINT) AS units_sold, CAST(sum(d.total_sales) AS DECIMAL(18,2)) AS total_sales
FROM daily d LEFT JOIN types t USING (brand, product_id)
GROUP BY 1, 2, 3
