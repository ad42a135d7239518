, viewed AS (
  SELECT v.session_id, v.brand, v.viewed_at, k.path_key, NULLIF(c.product_id, '') AS product_id
  FROM page_views v
  CROSS JOIN LATERAL (SELECT CASE WHEN v.page_path = '/' THEN '/' ELSE lower(rtrim(v.page_path, '/')) END AS path_key) k
  LEFT JOIN chosen c ON c.brand = v.brand AND c.path_key = k.path_key
), first_seen AS (
  SELECT cs.date, v.session_id, v.brand, v.product_id, min(v.viewed_at) AS at
  FROM viewed v JOIN cs USING (session_id, brand) WHERE v.product_id IS NOT NULL GROUP BY ALL
), carted AS (
  SELECT f.*, (SELECT min(v.viewed_at) FROM viewed v WHERE v.session_id = f.session_id AND v.brand = f.brand
                 AND v.path_key = '/cart' AND v.viewed_at >= f.at) AS cart_at
  FROM first_seen f
)
SELECT brand, date, product_id, count(*) AS sessions, count(cart_at) AS cart_sessions,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM viewed v WHERE v.session_id = carted.session_id AND v.brand = carted.brand
                                        AND v.path_key = '/checkout' AND v.viewed_at >= cart_at)) AS checkout_sessions
FROM carted GROUP BY ALL
