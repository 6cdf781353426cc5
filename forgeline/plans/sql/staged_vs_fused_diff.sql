WITH b AS (SELECT * FROM (
  SELECT DISTINCT t, us, run_uuid,
    coalesce(fx_1, min(fx_1) OVER i) AS fx_1, coalesce(fx_2, min(fx_2) OVER i) AS fx_2,
    coalesce(fy_1, min(fy_1) OVER i) AS fy_1, coalesce(fy_2, min(fy_2) OVER i) AS fy_2,
    coalesce(fz_1, min(fz_1) OVER i) AS fz_1, coalesce(fz_2, min(fz_2) OVER i) AS fz_2,
    coalesce(x_1, min(x_1) OVER i) AS x_1, coalesce(x_2, min(x_2) OVER i) AS x_2,
    coalesce(y_1, min(y_1) OVER i) AS y_1, coalesce(y_2, min(y_2) OVER i) AS y_2,
    coalesce(z_1, min(z_1) OVER i) AS z_1, coalesce(z_2, min(z_2) OVER i) AS z_2
  FROM (SELECT t, us, run_uuid, raw_time, raw_field, raw_robot, raw_run, raw_sensor, value,
          CASE WHEN channel = 'fx_1' THEN value END AS fx_1, CASE WHEN channel = 'fx_2' THEN value END AS fx_2,
          CASE WHEN channel = 'fy_1' THEN value END AS fy_1, CASE WHEN channel = 'fy_2' THEN value END AS fy_2,
          CASE WHEN channel = 'fz_1' THEN value END AS fz_1, CASE WHEN channel = 'fz_2' THEN value END AS fz_2,
          CASE WHEN channel = 'x_1' THEN value END AS x_1, CASE WHEN channel = 'x_2' THEN value END AS x_2,
          CASE WHEN channel = 'y_1' THEN value END AS y_1, CASE WHEN channel = 'y_2' THEN value END AS y_2,
          CASE WHEN channel = 'z_1' THEN value END AS z_1, CASE WHEN channel = 'z_2' THEN value END AS z_2
        FROM clean)
  WINDOW i AS (PARTITION BY run_uuid, us)))
SELECT run_uuid, t AS time, count(*) AS staged_rows,
  CAST((count(DISTINCT fx_1) >= 2)::INT + (count(DISTINCT fx_2) >= 2)::INT + (count(DISTINCT fy_1) >= 2)::INT
     + (count(DISTINCT fy_2) >= 2)::INT + (count(DISTINCT fz_1) >= 2)::INT + (count(DISTINCT fz_2) >= 2)::INT
     + (count(DISTINCT x_1) >= 2)::INT + (count(DISTINCT x_2) >= 2)::INT + (count(DISTINCT y_1) >= 2)::INT
     + (count(DISTINCT y_2) >= 2)::INT + (count(DISTINCT z_1) >= 2)::INT + (count(DISTINCT z_2) >= 2)::INT AS INTEGER)
     AS channels_differing
FROM b GROUP BY run_uuid, t HAVING count(*) > 1
