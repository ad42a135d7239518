, grid AS (
  SELECT u.brand, CAST(d AS DATE) AS date
  FROM usable u, range(DATE '2026-03-02', DATE '2026-04-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
), summ AS (SELECT brand, date, count(*) AS n FROM cs GROUP BY ALL),
snap AS (SELECT brand, date, sum(sessions) AS n FROM snapshot GROUP BY ALL)
SELECT g.brand, g.date, CAST(COALESCE(a.n, 0) AS BIGINT) AS summary_sessions, CAST(COALESCE(b.n, 0) AS BIGINT) AS snapshot_sessions,
       CAST(COALESCE(a.n, 0) - COALESCE(b.n, 0) AS BIGINT) AS gap
FROM grid g LEFT JOIN summ a USING (brand, date) LEFT JOIN snap b USING (brand, date)
