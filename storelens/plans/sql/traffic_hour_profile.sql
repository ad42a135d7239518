, byh AS (SELECT brand, date, hour, count(*) AS n, count(*) FILTER (WHERE atc) AS a FROM cs GROUP BY ALL),
grid AS (
  SELECT u.brand, CAST(d AS DATE) AS date, h AS hour
  FROM usable u, range(DATE '2026-03-02', DATE '2026-04-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d), range(0, 24) hh(h)
), dense AS (
  SELECT g.brand, g.hour, COALESCE(n, 0) AS n, COALESCE(a, 0) AS a
  FROM grid g LEFT JOIN byh b ON b.brand = g.brand AND b.date = g.date AND b.hour = g.hour
)
SELECT brand, CAST(hour AS INTEGER) AS hour, CAST(avg(n) AS DOUBLE) AS avg_sessions, CAST(avg(a) AS DOUBLE) AS avg_atc_sessions,
       CAST(max(n) AS BIGINT) AS peak_sessions
FROM dense GROUP BY brand, hour
