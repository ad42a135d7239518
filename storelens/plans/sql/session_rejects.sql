SELECT DISTINCT ON (session_id, received_at) session_id, received_at, brand, started_at, 'unknown_brand' AS reason
FROM web_sessions
WHERE brand NOT IN (SELECT COALESCE(NULLIF(brand_tag, ''), 'brand_' || CAST(brand_index AS VARCHAR)) FROM brand_registry)
