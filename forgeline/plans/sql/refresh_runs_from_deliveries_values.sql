WITH source_readings AS (
  SELECT time, value, field, robot_id, run_uuid, sensor_type FROM readings
  UNION ALL
  SELECT time, value, field, robot_id, run_uuid, sensor_type FROM delivered_readings WHERE regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)$') AND try_cast(time AS TIMESTAMPTZ) IS NOT NULL
)
SELECT run_uuid, min(t) AS run_start_time, max(t) AS run_stop_time,
       round(abs((max(us) - min(us)) // 1000) / 1000, 5) AS run_time,
       (coalesce(sum(x_1_displacement), 0) + coalesce(sum(y_1_displacement), 0) + coalesce(sum(z_1_displacement), 0)
        + coalesce(sum(x_2_displacement), 0) + coalesce(sum(y_2_displacement), 0)) / 1000 AS total_distance_travelled
FROM kin GROUP BY run_uuid
