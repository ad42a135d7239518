, bought AS (
  SELECT DISTINCT brand, order_id, product_id FROM lines WHERE order_id <> '' AND product_id <> ''
), held AS (
  SELECT brand, product_id, count(*) AS n FROM bought GROUP BY ALL
), totals AS (
  SELECT brand, count(DISTINCT order_id) AS n FROM bought GROUP BY ALL
), pairs AS (
  SELECT a.brand, a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM bought a JOIN bought b ON a.brand = b.brand AND a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT p.brand, product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b, orders * t.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN held a ON a.brand = p.brand AND a.product_id = product_a
JOIN held b ON b.brand = p.brand AND b.product_id = product_b JOIN totals t ON t.brand = p.brand
