WITH source_readings AS (
  SELECT r.time, r.value, r.field, r.robot_id, r.run_uuid, r.sensor_type
  FROM (SELECT time, value, field, robot_id, run_uuid, sensor_type FROM readings
        UNION ALL SELECT time, value, field, robot_id, run_uuid, sensor_type FROM delivered_readings) r
  JOIN channel_limits l ON l.channel = regexp_replace(r.field, '^\s+|\s+$', '', 'g') || '_' || CAST(r.robot_id AS VARCHAR)
  WHERE regexp_matches(r.time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)$')
    AND try_cast(r.time AS TIMESTAMPTZ) IS NOT NULL AND r.value BETWEEN l.min_value AND l.max_value
    AND regexp_replace(r.sensor_type, '^\s+|\s+$', '', 'g') = l.sensor_type),
named AS (
  SELECT CAST(CAST(run_uuid AS HUGEINT) AS VARCHAR) AS run_uuid, count(*) AS readings_in
  FROM (SELECT run_uuid FROM readings UNION ALL SELECT run_uuid FROM delivered_readings) GROUP BY 1),
used AS (SELECT CAST(CAST(run_uuid AS HUGEINT) AS VARCHAR) AS run_uuid, count(*) AS n FROM source_readings GROUP BY 1),
stats AS (
  SELECT run_uuid, min(t) AS run_start_time, max(t) AS run_stop_time,
         round(abs((max(us) - min(us)) // 1000) / 1000, 5) AS run_time,
         (coalesce(sum(x_1_displacement), 0) + coalesce(sum(y_1_displacement), 0) + coalesce(sum(z_1_displacement), 0)
          + coalesce(sum(x_2_displacement), 0) + coalesce(sum(y_2_displacement), 0)) / 1000 AS total_distance_travelled
  FROM kin GROUP BY run_uuid)
SELECT named.run_uuid, readings_in, readings_in - coalesce(used.n, 0) AS quarantined,
       run_start_time, run_stop_time, run_time, total_distance_travelled
FROM named LEFT JOIN used USING (run_uuid) LEFT JOIN stats USING (run_uuid)
