SELECT run_uuid, t AS time,
  CASE WHEN x_1_displacement IS NULL THEN 0.0 ELSE sum(x_1_displacement) OVER w END AS x_1_cumulative,
  CASE WHEN y_1_displacement IS NULL THEN 0.0 ELSE sum(y_1_displacement) OVER w END AS y_1_cumulative,
  CASE WHEN z_1_displacement IS NULL THEN 0.0 ELSE sum(z_1_displacement) OVER w END AS z_1_cumulative,
  CASE WHEN x_2_displacement IS NULL THEN 0.0 ELSE sum(x_2_displacement) OVER w END AS x_2_cumulative,
  CASE WHEN y_2_displacement IS NULL THEN 0.0 ELSE sum(y_2_displacement) OVER w END AS y_2_cumulative,
  CASE WHEN z_2_displacement IS NULL THEN 0.0 ELSE sum(z_2_displacement) OVER w END AS z_2_cumulative,
  (coalesce(sum(x_1_displacement) OVER w, 0) + coalesce(sum(y_1_displacement) OVER w, 0)
   + coalesce(sum(z_1_displacement) OVER w, 0) + coalesce(sum(x_2_displacement) OVER w, 0)
   + coalesce(sum(y_2_displacement) OVER w, 0)) / 1000 AS distance_so_far_m
FROM kin
WINDOW w AS (PARTITION BY run_uuid ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
