WITH quantities AS (
  SELECT run_uuid, channel AS quantity, value FROM clean WHERE channel IN (SELECT channel FROM channel_limits)
  UNION ALL SELECT run_uuid, 'v1', v1 FROM kin
  UNION ALL SELECT run_uuid, 'v2', v2 FROM kin)
SELECT run_uuid, quantity, count(*) AS n, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
FROM quantities WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY run_uuid, quantity
