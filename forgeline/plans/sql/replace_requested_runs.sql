WITH source_readings AS (
  SELECT time, value, field, robot_id, run_uuid, sensor_type FROM readings
  UNION ALL
  SELECT time, value, field, robot_id, run_uuid, sensor_type FROM delivered_readings WHERE regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)$') AND try_cast(time AS TIMESTAMPTZ) IS NOT NULL
),
req AS (SELECT request_id, requested_at, trim(run_uuid, ws.chars) AS run_uuid
        FROM run_requests, ws WHERE lower(trim(action, ws.chars)) = 'replace'),
latest AS (SELECT run_uuid, arg_max(request_id, (requested_at, request_id)) AS last_request_id FROM req GROUP BY run_uuid)
SELECT l.run_uuid, s.samples, l.last_request_id
FROM latest l JOIN (SELECT run_uuid, count(*) AS samples FROM obs GROUP BY run_uuid) s USING (run_uuid)
