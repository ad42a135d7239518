SELECT brand, product_id, CAST(count(*) AS BIGINT) AS paths,
       (array_agg(landing_page_path ORDER BY last_synced_at DESC NULLS LAST, landing_page_path DESC))[1] AS latest_path
FROM mapping WHERE product_id IS NOT NULL
GROUP BY brand, product_id HAVING count(*) >= 2
