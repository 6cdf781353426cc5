SELECT run_uuid, time,
  sqrt(svx_1 * svx_1 + svy_1 * svy_1 + svz_1 * svz_1) AS speed_1, sqrt(svx_2 * svx_2 + svy_2 * svy_2 + svz_2 * svz_2) AS speed_2,
  sqrt(sax_1 * sax_1 + say_1 * say_1 + saz_1 * saz_1) AS accel_1, sqrt(sax_2 * sax_2 + say_2 * say_2 + saz_2 * saz_2) AS accel_2,
  sqrt(fx_1 * fx_1 + fy_1 * fy_1 + fz_1 * fz_1) AS force_1, sqrt(fx_2 * fx_2 + fy_2 * fy_2 + fz_2 * fz_2) AS force_2
FROM (
SELECT run_uuid, t AS time, fx_1, fy_1, fz_1, fx_2, fy_2, fz_2, svx_1, svy_1, svz_1, svx_2, svy_2, svz_2,
  CASE WHEN dt <> 0 THEN (svx_1 - lag(svx_1) OVER w) / (dt / 1000) END AS sax_1,
  CASE WHEN dt <> 0 THEN (svy_1 - lag(svy_1) OVER w) / (dt / 1000) END AS say_1,
  CASE WHEN dt <> 0 THEN (svz_1 - lag(svz_1) OVER w) / (dt / 1000) END AS saz_1,
  CASE WHEN dt <> 0 THEN (svx_2 - lag(svx_2) OVER w) / (dt / 1000) END AS sax_2,
  CASE WHEN dt <> 0 THEN (svy_2 - lag(svy_2) OVER w) / (dt / 1000) END AS say_2,
  CASE WHEN dt <> 0 THEN (svz_2 - lag(svz_2) OVER w) / (dt / 1000) END AS saz_2
FROM (SELECT *,
  CASE WHEN dt <> 0 THEN ((x_1 - lag(x_1) OVER w) / 1000) / (dt / 1000) END AS svx_1,
  CASE WHEN dt <> 0 THEN ((y_1 - lag(y_1) OVER w) / 1000) / (dt / 1000) END AS svy_1,
  CASE WHEN dt <> 0 THEN ((z_1 - lag(z_1) OVER w) / 1000) / (dt / 1000) END AS svz_1,
  CASE WHEN dt <> 0 THEN ((x_2 - lag(x_2) OVER w) / 1000) / (dt / 1000) END AS svx_2,
  CASE WHEN dt <> 0 THEN ((y_2 - lag(y_2) OVER w) / 1000) / (dt / 1000) END AS svy_2,
  CASE WHEN dt <> 0 THEN ((z_2 - lag(z_2) OVER w) / 1000) / (dt / 1000) END AS svz_2
  FROM kin WINDOW w AS (PARTITION BY run_uuid ORDER BY us))
WINDOW w AS (PARTITION BY run_uuid ORDER BY us))
