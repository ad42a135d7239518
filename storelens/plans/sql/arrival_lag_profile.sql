, b AS (
  SELECT brand,
         CASE WHEN epoch_us(received_at) - epoch_us(started_at) >= 3 * 86400000000 THEN 'over_3d'
              WHEN epoch_us(received_at) - epoch_us(started_at) >= 86400000000 THEN '1d_to_3d'
              WHEN epoch_us(received_at) - epoch_us(started_at) >= 7200000000 THEN '2h_to_1d'
              WHEN epoch_us(received_at) - epoch_us(started_at) >= 900000000 THEN '15m_to_2h'
              ELSE 'under_15m' END AS bucket
  FROM web_sessions
), c AS (SELECT brand, bucket, count(*) AS records FROM b GROUP BY ALL)
SELECT brand, bucket, CAST(records AS BIGINT) AS records,
       CAST(records AS DOUBLE) / sum(records) OVER (PARTITION BY brand) AS share
FROM c
