SELECT run_uuid, t AS time, max(v1) OVER w AS v1_max_1s, max(v2) OVER w AS v2_max_1s
FROM kin
WINDOW w AS (PARTITION BY run_uuid ORDER BY us RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW)
