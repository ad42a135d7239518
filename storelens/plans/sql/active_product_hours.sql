SELECT brand, date, hour, product_id FROM traffic
UNION
SELECT brand, date, hour, product_id FROM sales
