SELECT brand, CASE WHEN landing_page_path = '/' THEN '/' ELSE lower(rtrim(landing_page_path, '/')) END AS path_key,
       CAST(sum(sessions) AS BIGINT) AS sessions, CAST(count(DISTINCT date) AS BIGINT) AS days,
       CAST(count(DISTINCT landing_page_path) AS BIGINT) AS spellings
FROM snapshot
WHERE starts_with(lower(landing_page_path), '/products/') AND product_id IS NULL
GROUP BY 1, 2
