-- Samples, gap fill and kinematics of the readings, written with plain
-- run-wide windows: one row per run and instant, the smallest value per
-- channel, midpoint fill (positions rounded to 3 decimals), trailing
-- carry-forward, then unsigned displacement, speed and acceleration.
-- It reads the CTE source_readings (the readings table unless a statement
-- defines it first).
ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
parsed AS (
  SELECT CAST(CAST(r.time AS TIMESTAMPTZ) AS TIMESTAMP) AS t,
         epoch_us(CAST(r.time AS TIMESTAMPTZ)) AS us,
         r.value,
         trim(r.field, ws.chars) || '_' || CAST(r.robot_id AS VARCHAR) AS channel,
         CAST(CAST(r.run_uuid AS HUGEINT) AS VARCHAR) AS run_uuid
  FROM source_readings r, ws
),
clean AS (
  SELECT DISTINCT r.time AS raw_time, r.value, r.field AS raw_field, r.robot_id AS raw_robot, r.run_uuid AS raw_run,
         r.sensor_type AS raw_sensor,
         CAST(CAST(r.time AS TIMESTAMPTZ) AS TIMESTAMP) AS t, epoch_us(CAST(r.time AS TIMESTAMPTZ)) AS us,
         trim(r.field, ws.chars) AS field, CAST(r.robot_id AS VARCHAR) AS robot_id,
         trim(r.sensor_type, ws.chars) AS sensor_type,
         trim(r.field, ws.chars) || '_' || CAST(r.robot_id AS VARCHAR) AS channel,
         CAST(CAST(r.run_uuid AS HUGEINT) AS VARCHAR) AS run_uuid
  FROM source_readings r, ws
),
obs AS (
  SELECT run_uuid, us, min(t) AS t,
    min(value) FILTER (WHERE channel = 'fx_1') AS fx_1, min(value) FILTER (WHERE channel = 'fx_2') AS fx_2,
    min(value) FILTER (WHERE channel = 'fy_1') AS fy_1, min(value) FILTER (WHERE channel = 'fy_2') AS fy_2,
    min(value) FILTER (WHERE channel = 'fz_1') AS fz_1, min(value) FILTER (WHERE channel = 'fz_2') AS fz_2,
    min(value) FILTER (WHERE channel = 'x_1') AS x_1, min(value) FILTER (WHERE channel = 'x_2') AS x_2,
    min(value) FILTER (WHERE channel = 'y_1') AS y_1, min(value) FILTER (WHERE channel = 'y_2') AS y_2,
    min(value) FILTER (WHERE channel = 'z_1') AS z_1, min(value) FILTER (WHERE channel = 'z_2') AS z_2
  FROM parsed GROUP BY run_uuid, us
),
scan AS (
  SELECT *,
    last_value(fx_1 IGNORE NULLS) OVER past AS p_fx_1, first_value(fx_1 IGNORE NULLS) OVER ahead AS n_fx_1,
    last_value(fx_2 IGNORE NULLS) OVER past AS p_fx_2, first_value(fx_2 IGNORE NULLS) OVER ahead AS n_fx_2,
    last_value(fy_1 IGNORE NULLS) OVER past AS p_fy_1, first_value(fy_1 IGNORE NULLS) OVER ahead AS n_fy_1,
    last_value(fy_2 IGNORE NULLS) OVER past AS p_fy_2, first_value(fy_2 IGNORE NULLS) OVER ahead AS n_fy_2,
    last_value(fz_1 IGNORE NULLS) OVER past AS p_fz_1, first_value(fz_1 IGNORE NULLS) OVER ahead AS n_fz_1,
    last_value(fz_2 IGNORE NULLS) OVER past AS p_fz_2, first_value(fz_2 IGNORE NULLS) OVER ahead AS n_fz_2,
    last_value(x_1 IGNORE NULLS) OVER past AS p_x_1, first_value(x_1 IGNORE NULLS) OVER ahead AS n_x_1,
    last_value(x_2 IGNORE NULLS) OVER past AS p_x_2, first_value(x_2 IGNORE NULLS) OVER ahead AS n_x_2,
    last_value(y_1 IGNORE NULLS) OVER past AS p_y_1, first_value(y_1 IGNORE NULLS) OVER ahead AS n_y_1,
    last_value(y_2 IGNORE NULLS) OVER past AS p_y_2, first_value(y_2 IGNORE NULLS) OVER ahead AS n_y_2,
    last_value(z_1 IGNORE NULLS) OVER past AS p_z_1, first_value(z_1 IGNORE NULLS) OVER ahead AS n_z_1,
    last_value(z_2 IGNORE NULLS) OVER past AS p_z_2, first_value(z_2 IGNORE NULLS) OVER ahead AS n_z_2
  FROM obs
  WINDOW past AS (PARTITION BY run_uuid ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         ahead AS (PARTITION BY run_uuid ORDER BY us ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (
  SELECT run_uuid, us, t,
    coalesce(fx_1, (p_fx_1 + n_fx_1) / 2, p_fx_1) AS fx_1, coalesce(fx_2, (p_fx_2 + n_fx_2) / 2, p_fx_2) AS fx_2,
    coalesce(fy_1, (p_fy_1 + n_fy_1) / 2, p_fy_1) AS fy_1, coalesce(fy_2, (p_fy_2 + n_fy_2) / 2, p_fy_2) AS fy_2,
    coalesce(fz_1, (p_fz_1 + n_fz_1) / 2, p_fz_1) AS fz_1, coalesce(fz_2, (p_fz_2 + n_fz_2) / 2, p_fz_2) AS fz_2,
    coalesce(x_1, round((p_x_1 + n_x_1) / 2 * 1000) / 1000 + 0.0, p_x_1) AS x_1,
    coalesce(x_2, round((p_x_2 + n_x_2) / 2 * 1000) / 1000 + 0.0, p_x_2) AS x_2,
    coalesce(y_1, round((p_y_1 + n_y_1) / 2 * 1000) / 1000 + 0.0, p_y_1) AS y_1,
    coalesce(y_2, round((p_y_2 + n_y_2) / 2 * 1000) / 1000 + 0.0, p_y_2) AS y_2,
    coalesce(z_1, round((p_z_1 + n_z_1) / 2 * 1000) / 1000 + 0.0, p_z_1) AS z_1,
    coalesce(z_2, round((p_z_2 + n_z_2) / 2 * 1000) / 1000 + 0.0, p_z_2) AS z_2
  FROM scan
),
lagged AS (
  SELECT *,
    (us - lag(us) OVER w) // 1000 AS dt,
    (lag(us) OVER w - lag(us, 2) OVER w) // 1000 AS dt_prev,
    abs(x_1 - lag(x_1) OVER w) AS x_1_displacement, abs(lag(x_1) OVER w - lag(x_1, 2) OVER w) AS dp_x_1,
    abs(y_1 - lag(y_1) OVER w) AS y_1_displacement, abs(lag(y_1) OVER w - lag(y_1, 2) OVER w) AS dp_y_1,
    abs(z_1 - lag(z_1) OVER w) AS z_1_displacement, abs(lag(z_1) OVER w - lag(z_1, 2) OVER w) AS dp_z_1,
    abs(x_2 - lag(x_2) OVER w) AS x_2_displacement, abs(lag(x_2) OVER w - lag(x_2, 2) OVER w) AS dp_x_2,
    abs(y_2 - lag(y_2) OVER w) AS y_2_displacement, abs(lag(y_2) OVER w - lag(y_2, 2) OVER w) AS dp_y_2,
    abs(z_2 - lag(z_2) OVER w) AS z_2_displacement, abs(lag(z_2) OVER w - lag(z_2, 2) OVER w) AS dp_z_2
  FROM filled
  WINDOW w AS (PARTITION BY run_uuid ORDER BY us)
),
speeds AS (
  SELECT *,
    CASE WHEN dt <> 0 THEN (x_1_displacement / 1000) / (dt / 1000) END AS vx_1,
    CASE WHEN dt <> 0 THEN (y_1_displacement / 1000) / (dt / 1000) END AS vy_1,
    CASE WHEN dt <> 0 THEN (z_1_displacement / 1000) / (dt / 1000) END AS vz_1,
    CASE WHEN dt <> 0 THEN (x_2_displacement / 1000) / (dt / 1000) END AS vx_2,
    CASE WHEN dt <> 0 THEN (y_2_displacement / 1000) / (dt / 1000) END AS vy_2,
    CASE WHEN dt <> 0 THEN (z_2_displacement / 1000) / (dt / 1000) END AS vz_2,
    CASE WHEN dt_prev <> 0 THEN (dp_x_1 / 1000) / (dt_prev / 1000) END AS pvx_1,
    CASE WHEN dt_prev <> 0 THEN (dp_y_1 / 1000) / (dt_prev / 1000) END AS pvy_1,
    CASE WHEN dt_prev <> 0 THEN (dp_z_1 / 1000) / (dt_prev / 1000) END AS pvz_1,
    CASE WHEN dt_prev <> 0 THEN (dp_x_2 / 1000) / (dt_prev / 1000) END AS pvx_2,
    CASE WHEN dt_prev <> 0 THEN (dp_y_2 / 1000) / (dt_prev / 1000) END AS pvy_2,
    CASE WHEN dt_prev <> 0 THEN (dp_z_2 / 1000) / (dt_prev / 1000) END AS pvz_2
  FROM lagged
),
kin AS (
  SELECT *,
    CASE WHEN dt <> 0 THEN abs(vx_1 - pvx_1) / (dt / 1000) END AS ax_1,
    CASE WHEN dt <> 0 THEN abs(vy_1 - pvy_1) / (dt / 1000) END AS ay_1,
    CASE WHEN dt <> 0 THEN abs(vz_1 - pvz_1) / (dt / 1000) END AS az_1,
    CASE WHEN dt <> 0 THEN abs(vx_2 - pvx_2) / (dt / 1000) END AS ax_2,
    CASE WHEN dt <> 0 THEN abs(vy_2 - pvy_2) / (dt / 1000) END AS ay_2,
    CASE WHEN dt <> 0 THEN abs(vz_2 - pvz_2) / (dt / 1000) END AS az_2,
    vx_1 + vy_1 + vz_1 AS v1, vx_2 + vy_2 + vz_2 AS v2,
    abs(fx_1) + abs(fy_1) + abs(fz_1) AS f1, abs(fx_2) + abs(fy_2) + abs(fz_2) AS f2
  FROM speeds
)
