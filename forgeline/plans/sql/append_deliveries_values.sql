WITH rows_all AS (
  SELECT time, value, field, robot_id, run_uuid, sensor_type, 0 AS src, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS batch_id
  FROM readings
  UNION ALL
  SELECT time, value, field, robot_id, run_uuid, sensor_type, 1, landed_at, batch_id FROM delivered_readings WHERE regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)$') AND try_cast(time AS TIMESTAMPTZ) IS NOT NULL
),
firsts AS (
  SELECT time, value, field, robot_id, run_uuid, sensor_type,
         min({'s': src, 'l': landed_at, 'b': batch_id}).b AS batch_id
  FROM rows_all GROUP BY time, value, field, robot_id, run_uuid, sensor_type)
SELECT CAST(CAST(f.time AS TIMESTAMPTZ) AS TIMESTAMP) AS time, f.value, trim(f.field, ws.chars) AS field,
       CAST(f.robot_id AS VARCHAR) AS robot_id, CAST(CAST(f.run_uuid AS HUGEINT) AS VARCHAR) AS run_uuid,
       trim(f.sensor_type, ws.chars) AS sensor_type, f.batch_id
FROM firsts f, ws
