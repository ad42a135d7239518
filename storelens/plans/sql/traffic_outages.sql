, grid AS (
  SELECT brand, CAST(d AS DATE) AS date, CAST(h AS INTEGER) AS hour, row_number() OVER (PARTITION BY brand ORDER BY d, h) AS place
  FROM usable, generate_series(DATE '2026-03-02', DATE '2026-04-30', INTERVAL 1 DAY) g(d), range(24) r(h)
), hours AS (
  SELECT g.brand, g.date, g.hour, g.place, count(cs.session_id) AS n
  FROM grid g LEFT JOIN cs USING (brand, date, hour) GROUP BY ALL
), numbered AS (
  SELECT *, avg(n) OVER (PARTITION BY brand, hour) AS usual,
         count(*) FILTER (WHERE n > 0) OVER (PARTITION BY brand ORDER BY place) AS busy_before
  FROM hours
)
SELECT brand, arg_min(date, place) AS start_date, arg_min(hour, place) AS start_hour, arg_max(date, place) AS end_date,
       arg_max(hour, place) AS end_hour, count(*) AS hours, sum(usual) AS expected_sessions
FROM numbered WHERE n = 0 GROUP BY brand, busy_before
