WITH rows_all AS (
  SELECT 'readings' AS source, NULL::BIGINT AS batch_id, time, value, field, robot_id, run_uuid, sensor_type FROM readings
  UNION ALL
  SELECT 'delivered_readings', batch_id, time, value, field, robot_id, run_uuid, sensor_type FROM delivered_readings),
checked AS (
  SELECT r.*, trim(r.field, ws.chars) AS f, trim(r.sensor_type, ws.chars) AS st,
         CASE WHEN regexp_matches(r.time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)$')
              THEN try_cast(r.time AS TIMESTAMPTZ) END AS t
  FROM rows_all r, ws)
SELECT c.source, c.batch_id, c.time, c.value, c.field, c.robot_id, c.run_uuid, c.sensor_type,
  CASE WHEN c.t IS NULL THEN 'bad_time'
       WHEN c.f IS NULL OR c.f NOT IN ('x', 'y', 'z', 'fx', 'fy', 'fz') OR c.robot_id IS NULL OR c.robot_id NOT IN (1, 2) THEN 'unknown_channel'
       WHEN c.value IS NULL THEN 'null_value'
       WHEN isnan(c.value) THEN 'nan_value'
       WHEN c.st IS NULL OR c.st <> CASE WHEN c.f IN ('x', 'y', 'z') THEN 'encoder' ELSE 'load_cell' END THEN 'sensor_mismatch'
       WHEN c.value < l.min_value OR c.value > l.max_value THEN 'out_of_range' END AS reason
FROM checked c LEFT JOIN channel_limits l ON l.channel = c.f || '_' || CAST(c.robot_id AS VARCHAR)
WHERE c.t IS NULL
   OR c.f IS NULL OR c.f NOT IN ('x', 'y', 'z', 'fx', 'fy', 'fz') OR c.robot_id IS NULL OR c.robot_id NOT IN (1, 2)
   OR c.value IS NULL OR isnan(c.value)
   OR c.st IS NULL OR c.st <> CASE WHEN c.f IN ('x', 'y', 'z') THEN 'encoder' ELSE 'load_cell' END
   OR c.value < l.min_value OR c.value > l.max_value
