SELECT c.t AS time, coalesce(c.fx_1, f.fx_1) AS fx_1, coalesce(c.fx_2, f.fx_2) AS fx_2, coalesce(c.fy_1, f.fy_1) AS fy_1, coalesce(c.fy_2, f.fy_2) AS fy_2, coalesce(c.fz_1, f.fz_1) AS fz_1, coalesce(c.fz_2, f.fz_2) AS fz_2, coalesce(c.x_1, f.x_1) AS x_1, coalesce(c.x_2, f.x_2) AS x_2, coalesce(c.y_1, f.y_1) AS y_1, coalesce(c.y_2, f.y_2) AS y_2, coalesce(c.z_1, f.z_1) AS z_1, coalesce(c.z_2, f.z_2) AS z_2, c.run_uuid
FROM (SELECT DISTINCT * FROM (SELECT t, us, run_uuid,
  coalesce(fx_1, min(fx_1) OVER (PARTITION BY run_uuid, us)) AS fx_1,
  coalesce(fy_1, min(fy_1) OVER (PARTITION BY run_uuid, us)) AS fy_1,
  coalesce(fz_1, min(fz_1) OVER (PARTITION BY run_uuid, us)) AS fz_1,
  coalesce(x_1, min(x_1) OVER (PARTITION BY run_uuid, us)) AS x_1,
  coalesce(y_1, min(y_1) OVER (PARTITION BY run_uuid, us)) AS y_1,
  coalesce(z_1, min(z_1) OVER (PARTITION BY run_uuid, us)) AS z_1,
  coalesce(fx_2, min(fx_2) OVER (PARTITION BY run_uuid, us)) AS fx_2,
  coalesce(fy_2, min(fy_2) OVER (PARTITION BY run_uuid, us)) AS fy_2,
  coalesce(fz_2, min(fz_2) OVER (PARTITION BY run_uuid, us)) AS fz_2,
  coalesce(x_2, min(x_2) OVER (PARTITION BY run_uuid, us)) AS x_2,
  coalesce(y_2, min(y_2) OVER (PARTITION BY run_uuid, us)) AS y_2,
  coalesce(z_2, min(z_2) OVER (PARTITION BY run_uuid, us)) AS z_2
FROM (SELECT t, us, run_uuid,
  CASE WHEN channel = 'fx_1' THEN value END AS fx_1, CASE WHEN channel = 'fx_2' THEN value END AS fx_2,
  CASE WHEN channel = 'fy_1' THEN value END AS fy_1, CASE WHEN channel = 'fy_2' THEN value END AS fy_2,
  CASE WHEN channel = 'fz_1' THEN value END AS fz_1, CASE WHEN channel = 'fz_2' THEN value END AS fz_2,
  CASE WHEN channel = 'x_1' THEN value END AS x_1, CASE WHEN channel = 'x_2' THEN value END AS x_2,
  CASE WHEN channel = 'y_1' THEN value END AS y_1, CASE WHEN channel = 'y_2' THEN value END AS y_2,
  CASE WHEN channel = 'z_1' THEN value END AS z_1, CASE WHEN channel = 'z_2' THEN value END AS z_2
FROM clean))) c
JOIN filled f USING (run_uuid, us)
