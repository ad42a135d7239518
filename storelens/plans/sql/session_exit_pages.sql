, last_views AS (
  SELECT session_id, brand, page_path FROM page_views
  QUALIFY row_number() OVER (PARTITION BY session_id, brand ORDER BY viewed_at DESC, view_id DESC) = 1
)
SELECT brand, date, NULLIF(v.page_path, '') AS exit_page_path, count(*) AS sessions
FROM cs LEFT JOIN last_views v USING (session_id, brand) GROUP BY ALL
