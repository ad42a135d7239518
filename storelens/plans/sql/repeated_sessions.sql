SELECT session_id, min(brand) AS brand, CAST(count(*) AS BIGINT) AS records, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM web_sessions GROUP BY session_id HAVING count(*) > 1
