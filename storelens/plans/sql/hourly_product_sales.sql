SELECT brand, date, hour, product_id, product_title, orders, units_sold, total_sales FROM sales
