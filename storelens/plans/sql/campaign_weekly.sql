, daily AS (
  SELECT brand, date, lower(landing_page_path) AS k1, lower(utm_campaign) AS k2, lower(product_id) AS k3, lower(referrer_name) AS k4,
         min(landing_page_path) AS landing_page_path, min(utm_campaign) AS utm_campaign, min(product_id) AS product_id,
         min(referrer_name) AS referrer_name, sum(sessions) AS S, sum(sessions_with_cart_additions) AS C
  FROM snapshot WHERE utm_campaign IS NOT NULL GROUP BY ALL
), g AS (
  SELECT d.brand, CAST(d.date - CAST(isodow(d.date) - 1 AS INTEGER) AS DATE) AS week, k1, k2, k3, k4,
         min(landing_page_path) AS landing_page_path, min(utm_campaign) AS utm_campaign, min(d.product_id) AS product_id,
         min(referrer_name) AS referrer_name, sum(S) AS S, sum(C) AS C, sum(COALESCE(o.orders, 0)) AS O
  FROM daily d LEFT JOIN dpo o ON o.brand = d.brand AND o.date = d.date AND o.product_id = d.product_id GROUP BY ALL
)
SELECT brand, week, landing_page_path, utm_campaign, product_id, referrer_name, CAST(S AS BIGINT) AS sessions,
       CAST(C AS BIGINT) AS sessions_with_cart_additions,
       CAST(CAST(CASE WHEN S > 0 THEN (2 * CAST(C AS HUGEINT) * 1000000 + S) // (2 * S) ELSE 0 END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS add_to_cart_rate_pct,
       CAST(CAST(CASE WHEN S > 0 THEN (2 * CAST(O AS HUGEINT) * 1000000 + S) // (2 * S) ELSE 0 END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS conversion_rate_pct
FROM g
