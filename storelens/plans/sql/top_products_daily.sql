, ph AS (
  SELECT k.brand, k.date, k.hour, k.product_id, COALESCE(t.product_title, s.product_title, 'Unknown') AS product_title,
         COALESCE(t.sessions, 0) AS sessions, COALESCE(s.orders, 0) AS orders, COALESCE(s.total_sales, 0) AS total_sales
  FROM (SELECT brand, date, hour, product_id FROM traffic UNION SELECT brand, date, hour, product_id FROM sales) k
  LEFT JOIN traffic t USING (brand, date, hour, product_id) LEFT JOIN sales s USING (brand, date, hour, product_id)
), g AS (
  SELECT brand, date, product_id, max(product_title) AS product_title, CAST(sum(total_sales) AS DECIMAL(18,2)) AS total_sales,
         CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(sessions) AS BIGINT) AS sessions
  FROM ph GROUP BY brand, date, product_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY brand, date ORDER BY total_sales DESC, sessions DESC, product_id ASC) AS INTEGER) AS rank
  FROM g
)
SELECT brand, date, rank, product_id, product_title, total_sales, orders, sessions FROM r WHERE rank <= 10
