SELECT run_uuid, robot_id, sensor_type, count(*) AS instants,
       quantile_cont(iv, 0.5) AS median_interval_ms, max(iv) AS max_interval_ms,
       count(*) FILTER (WHERE iv > 3 * CASE WHEN sensor_type = 'encoder' THEN 12.0 ELSE 10.0 END) AS long_gaps
FROM (SELECT *, (us - lag(us) OVER (PARTITION BY run_uuid, robot_id, sensor_type ORDER BY us)) / 1000.0 AS iv
      FROM (SELECT DISTINCT run_uuid, robot_id, sensor_type, us FROM clean
            WHERE robot_id IN ('1', '2') AND sensor_type IN ('encoder', 'load_cell')))
GROUP BY run_uuid, robot_id, sensor_type
