SELECT brand, date, hour, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE atc) AS BIGINT) AS sessions_with_cart_additions
FROM cs GROUP BY brand, date, hour
