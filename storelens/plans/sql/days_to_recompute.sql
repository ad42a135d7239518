, s AS (
  SELECT brand, DATE '1970-01-01' + CAST(floor((epoch_us(started_at) + 19800000000) / 86400000000) AS INTEGER) AS date,
         count(DISTINCT session_id) AS n
  FROM web_sessions WHERE received_at > TIMESTAMPTZ '2026-04-20 00:00:00+00' AND brand IN (SELECT brand FROM usable)
  GROUP BY ALL
), l AS (
  SELECT brand, created_dt AS date, count(*) AS n FROM lines
  WHERE exported_at > TIMESTAMPTZ '2026-04-20 00:00:00+00' AND created_dt IS NOT NULL GROUP BY ALL
)
SELECT COALESCE(s.brand, l.brand) AS brand, COALESCE(s.date, l.date) AS date,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS late_sessions, CAST(COALESCE(l.n, 0) AS BIGINT) AS late_lines
FROM s FULL OUTER JOIN l ON s.brand = l.brand AND s.date = l.date
