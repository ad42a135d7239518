, days AS (
  SELECT brand, CAST(d AS DATE) AS date, epoch_us(CAST(d AS TIMESTAMP)) + 63000000000 AS cutoff
  FROM usable, generate_series(DATE '2026-03-02', DATE '2026-04-30', INTERVAL 1 DAY) g(d)
), seen AS (
  SELECT days.brand, days.date, cs.session_id,
         bool_or(epoch_us(r.started_at) < cutoff AND epoch_us(r.received_at) <= cutoff) AS published
  FROM days JOIN cs USING (brand, date)
  JOIN web_sessions r ON r.session_id = cs.session_id AND r.human_or_bot_session IN ('human', 'bot') AND r.brand IN (SELECT brand FROM usable)
  GROUP BY ALL
), ordered AS (
  SELECT days.brand, days.date, l.order_id, bool_or(epoch_us(l.exported_at) <= cutoff) AS published
  FROM days JOIN lines l ON l.brand = days.brand AND l.created_dt = days.date
  WHERE l.order_id IS NOT NULL GROUP BY ALL
)
SELECT brand, date,
       (SELECT count(*) FILTER (WHERE published) FROM seen s WHERE s.brand = days.brand AND s.date = days.date) AS published_sessions,
       (SELECT count(*) FROM seen s WHERE s.brand = days.brand AND s.date = days.date) AS final_sessions,
       (SELECT count(*) FILTER (WHERE published) FROM ordered o WHERE o.brand = days.brand AND o.date = days.date) AS published_orders,
       (SELECT count(*) FROM ordered o WHERE o.brand = days.brand AND o.date = days.date) AS final_orders
FROM days
