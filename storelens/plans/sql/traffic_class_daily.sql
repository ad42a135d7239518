SELECT brand, DATE '1970-01-01' + CAST(floor((epoch_us(started_at) + 19800000000) / 86400000000) AS INTEGER) AS date,
       human_or_bot_session, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       COALESCE(human_or_bot_session IN ('human', 'bot'), false) AS counted
FROM web_sessions WHERE brand IN (SELECT brand FROM usable)
GROUP BY 1, 2, 3
