SELECT brand, date, landing_page_type, landing_page_path, utm_source, utm_medium, utm_campaign, utm_content,
       utm_term, referrer_name, product_id, product_title, sessions, sessions_with_cart_additions
FROM snapshot
