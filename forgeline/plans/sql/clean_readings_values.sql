SELECT t AS time, value, field, robot_id, run_uuid, sensor_type FROM clean
