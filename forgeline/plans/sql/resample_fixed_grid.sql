WITH bounds AS (SELECT run_uuid, min(us) AS s, max(us) AS e FROM filled GROUP BY run_uuid),
grid AS (SELECT run_uuid, s + k * 10000 AS us FROM bounds, LATERAL (SELECT unnest(range(0, (e - s) // 10000 + 1)) AS k)),
both_rows AS (
  SELECT run_uuid, us, 0 AS g, fx_1, fx_2, fy_1, fy_2, fz_1, fz_2, x_1, x_2, y_1, y_2, z_1, z_2, us AS su FROM filled
  UNION ALL
  SELECT run_uuid, us, 1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM grid),
carried AS (
  SELECT *, last_value(su IGNORE NULLS) OVER (PARTITION BY run_uuid ORDER BY us, g ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS src
  FROM both_rows)
SELECT c.run_uuid, make_timestamp(c.us) AS time, f.fx_1, f.fx_2, f.fy_1, f.fy_2, f.fz_1, f.fz_2,
       f.x_1, f.x_2, f.y_1, f.y_2, f.z_1, f.z_2
FROM carried c JOIN filled f ON f.run_uuid = c.run_uuid AND f.us = c.src
WHERE c.g = 1
