SELECT DISTINCT brand, landing_page_path,
       CASE WHEN landing_page_path = '/' THEN '/' ELSE lower(rtrim(landing_page_path, '/')) END AS path_key
FROM web_sessions WHERE landing_page_path IS NOT NULL
