SELECT robot_id, sensor_type, field, CAST(grouping(robot_id, sensor_type, field) AS INTEGER) AS rolled,
       count(*) AS readings, count(DISTINCT run_uuid) AS runs
FROM clean
GROUP BY CUBE (robot_id, sensor_type, field)
