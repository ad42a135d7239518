, k AS (
  SELECT brand, CASE WHEN landing_page_path = '/' THEN '/' ELSE lower(rtrim(landing_page_path, '/')) END AS path_key,
         product_id, last_synced_at
  FROM mapping
)
SELECT brand, path_key, CAST(count(*) AS BIGINT) AS mapping_rows, CAST(count(DISTINCT product_id) AS BIGINT) AS product_ids,
       (array_agg(product_id ORDER BY last_synced_at DESC NULLS LAST, product_id DESC NULLS LAST))[1] AS chosen_product_id
FROM k GROUP BY brand, path_key HAVING count(*) >= 2
