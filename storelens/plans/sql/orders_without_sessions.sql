SELECT o.brand, o.date, o.product_id, o.orders FROM dpo o
WHERE o.orders > 0 AND o.product_id <> ''
  AND NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.brand = o.brand AND s.date = o.date AND s.product_id = o.product_id)
