, b AS (
  SELECT brand,
         epoch_us(exported_at) - (epoch_us(CAST(created_dt AS TIMESTAMP)) + CAST(created_hr AS BIGINT) * 3600000000
                                  - 19800000000) AS lag
  FROM lines WHERE created_dt IS NOT NULL AND created_hr BETWEEN 0 AND 23
), c AS (
  SELECT brand,
         CASE WHEN lag >= 3 * 86400000000 THEN 'over_3d' WHEN lag >= 86400000000 THEN '1d_to_3d'
              WHEN lag >= 7200000000 THEN '2h_to_1d' WHEN lag >= 900000000 THEN '15m_to_2h'
              ELSE 'under_15m' END AS bucket, count(*) AS lines
  FROM b GROUP BY ALL
)
SELECT brand, bucket, CAST(lines AS BIGINT) AS lines, CAST(lines AS DOUBLE) / sum(lines) OVER (PARTITION BY brand) AS share
FROM c
