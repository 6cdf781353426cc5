SELECT run_uuid, t AS time,
  avg(f1) OVER w AS f1_mean_100ms, count(f1) OVER w AS f1_count,
  avg(f2) OVER w AS f2_mean_100ms, count(f2) OVER w AS f2_count
FROM kin
WINDOW w AS (PARTITION BY run_uuid ORDER BY us RANGE BETWEEN 99999 PRECEDING AND CURRENT ROW)
