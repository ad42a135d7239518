SELECT u.brand, CAST(d AS DATE) AS date
FROM usable u, range(DATE '2026-03-02', DATE '2026-04-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
