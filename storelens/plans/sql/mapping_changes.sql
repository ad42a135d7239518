, j AS (
  SELECT a.*, b.landing_page_path IS NOT NULL AS had, b.product_id AS old_product_id,
         (a.product_id IS DISTINCT FROM b.product_id OR a.status IS DISTINCT FROM b.status
          OR a.title IS DISTINCT FROM b.title OR a.product_type IS DISTINCT FROM b.product_type) AS differs,
         a.last_synced_at IS DISTINCT FROM b.last_synced_at AS restamped
  FROM mapping a LEFT JOIN landing_mapping b ON a.brand = b.brand AND a.landing_page_path = b.landing_page_path
)
SELECT brand, landing_page_path,
       CASE WHEN NOT had THEN 'added' WHEN differs THEN 'updated' ELSE 'resynced' END AS change,
       old_product_id, product_id AS new_product_id, last_synced_at
FROM j WHERE NOT had OR differs OR restamped
