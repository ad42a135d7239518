-- Shared definitions (DuckDB): usable brands, counted sessions, the mapping after
-- every catalog page and the row each path key uses. Local time is Asia/Kolkata,
-- a fixed +05:30 offset, computed from epoch microseconds.
usable AS (
  SELECT brand_index,
         COALESCE(NULLIF(brand_tag, ''), 'brand_' || CAST(brand_index AS VARCHAR)) AS brand,
         COALESCE(NULLIF(brand_name, ''), upper(COALESCE(NULLIF(brand_tag, ''), 'brand_' || CAST(brand_index AS VARCHAR)))) AS brand_name,
         shop_name, api_version
  FROM brand_registry
  WHERE NULLIF(shop_name, '') IS NOT NULL AND NULLIF(api_version, '') IS NOT NULL
    AND NULLIF(access_token, '') IS NOT NULL AND NULLIF(db_database, '') IS NOT NULL
),
ws AS (
  SELECT r.*,
         DATE '1970-01-01' + CAST(floor((epoch_us(started_at) + 19800000000) / 86400000000) AS INTEGER) AS date,
         CAST(floor(((epoch_us(started_at) + 19800000000) % 86400000000) / 3600000000) AS INTEGER) AS hour
  FROM (
    SELECT * FROM web_sessions
    WHERE human_or_bot_session IN ('human', 'bot') AND brand IN (SELECT brand FROM usable)
    QUALIFY row_number() OVER (
      PARTITION BY session_id
      ORDER BY received_at NULLS FIRST, brand NULLS FIRST, started_at NULLS FIRST, human_or_bot_session NULLS FIRST,
               added_to_cart NULLS FIRST, landing_page_type NULLS FIRST,
               landing_page_path NULLS FIRST, utm_source NULLS FIRST, utm_medium NULLS FIRST,
               utm_campaign NULLS FIRST, utm_content NULLS FIRST, utm_term NULLS FIRST,
               referrer_name NULLS FIRST) = 1
  ) r
),
cs AS (
  SELECT session_id, brand, date, hour,
         COALESCE(NULLIF(landing_page_type, ''), 'Unknown') AS landing_page_type,
         NULLIF(landing_page_path, '') AS landing_page_path,
         NULLIF(utm_source, '') AS utm_source, NULLIF(utm_medium, '') AS utm_medium,
         NULLIF(utm_campaign, '') AS utm_campaign, NULLIF(utm_content, '') AS utm_content,
         NULLIF(utm_term, '') AS utm_term, NULLIF(referrer_name, '') AS referrer_name,
         COALESCE(added_to_cart, false) AS atc
  FROM ws
),
cat AS (
  SELECT fetch_id, brand, fetched_at, e AS elem, p AS position
  FROM (
    SELECT fetch_id, brand, fetched_at,
           unnest(json_extract(json_extract(body, '$.products'), '$[*]')) AS e,
           generate_subscripts(json_extract(json_extract(body, '$.products'), '$[*]'), 1) - 1 AS p
    FROM catalog_pages
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(json_extract(body, '$.products')) = 'ARRAY'
  ) x
  WHERE json_type(e) = 'OBJECT'
),
applied AS (
  SELECT brand, landing_page_path, product_id, status, title, product_type, last_synced_at,
         0 AS src, CAST(NULL AS TIMESTAMPTZ) AS at_ts, CAST(NULL AS BIGINT) AS fid, CAST(NULL AS BIGINT) AS pos
  FROM landing_mapping
  UNION ALL
  SELECT brand, '/products/' || json_extract_string(elem, '$.handle'),
         CAST(CAST(json_extract(elem, '$.id') AS BIGINT) AS VARCHAR),
         NULLIF(json_extract_string(elem, '$.status'), ''),
         NULLIF(json_extract_string(elem, '$.title'), ''),
         NULLIF(json_extract_string(elem, '$.product_type'), ''),
         fetched_at, 1, fetched_at, fetch_id, position
  FROM cat
  WHERE NULLIF(json_extract_string(elem, '$.handle'), '') IS NOT NULL
),
mapping AS (
  SELECT brand, landing_page_path, product_id, status, title, product_type, last_synced_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, landing_page_path
                                 ORDER BY src DESC, at_ts DESC NULLS LAST, fid DESC NULLS LAST, pos DESC NULLS LAST) AS rn
    FROM applied
  ) t WHERE rn = 1
),
chosen AS (
  SELECT brand, path_key, product_id, title, product_type
  FROM (
    SELECT *,
           CASE WHEN landing_page_path = '/' THEN '/' ELSE lower(rtrim(landing_page_path, '/')) END AS path_key,
           row_number() OVER (PARTITION BY brand,
                              CASE WHEN landing_page_path = '/' THEN '/' ELSE lower(rtrim(landing_page_path, '/')) END
                              ORDER BY last_synced_at DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
    FROM mapping
  ) t WHERE rn = 1
),
lines AS (
  SELECT * FROM order_lines WHERE brand IN (SELECT brand FROM usable)
),
snapshot AS (
  SELECT d.*, c.product_id, c.title AS product_title, c.product_type
  FROM (
    SELECT brand, date, landing_page_type, landing_page_path, utm_source, utm_medium, utm_campaign,
           utm_content, utm_term, referrer_name,
           CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE atc) AS BIGINT) AS sessions_with_cart_additions
    FROM cs WHERE landing_page_path IS NOT NULL
    GROUP BY ALL
  ) d
  LEFT JOIN chosen c
    ON c.brand = d.brand
   AND c.path_key = CASE WHEN d.landing_page_path = '/' THEN '/' ELSE lower(rtrim(d.landing_page_path, '/')) END
),
detail AS (
  SELECT d.*, c.product_id, c.title AS product_title
  FROM (
    SELECT brand, date, hour, landing_page_type, landing_page_path, utm_source, utm_medium, utm_campaign,
           utm_content, utm_term, referrer_name,
           CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE atc) AS BIGINT) AS sessions_with_cart_additions
    FROM cs WHERE landing_page_path IS NOT NULL
    GROUP BY ALL
  ) d
  LEFT JOIN chosen c
    ON c.brand = d.brand
   AND c.path_key = CASE WHEN d.landing_page_path = '/' THEN '/' ELSE lower(rtrim(d.landing_page_path, '/')) END
),
dpo AS (
  SELECT brand, created_dt AS date, product_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
  FROM lines WHERE created_dt IS NOT NULL AND product_id IS NOT NULL
  GROUP BY ALL
),
traffic AS (
  SELECT brand, date, hour, product_id, max(product_title) AS product_title,
         CAST(sum(sessions) AS BIGINT) AS sessions,
         CAST(sum(sessions_with_cart_additions) AS BIGINT) AS sessions_with_cart_additions
  FROM detail WHERE product_id IS NOT NULL AND product_id <> ''
  GROUP BY brand, date, hour, product_id
),
sales AS (
  SELECT brand, created_dt AS date, created_hr AS hour, product_id, max(line_item) AS product_title,
         CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
         CAST(sum(greatest(COALESCE(line_item_quantity, 0), 0)) AS BIGINT) AS units_sold,
         CAST(round(sum(COALESCE(line_item_price, 0) * greatest(COALESCE(line_item_quantity, 0), 0)
                        - COALESCE(line_item_total_discount, 0)), 2) AS DECIMAL(18,2)) AS total_sales
  FROM lines
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND product_id <> ''
    AND created_dt IS NOT NULL AND created_hr BETWEEN 0 AND 23
  GROUP BY brand, created_dt, created_hr, product_id
)
