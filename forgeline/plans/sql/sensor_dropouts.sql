SELECT run_uuid, robot_id, sensor_type, make_timestamp(pus) AS gap_start, make_timestamp(us) AS gap_end,
       (us - pus) / 1000.0 AS gap_ms
FROM (SELECT *, lag(us) OVER (PARTITION BY run_uuid, robot_id, sensor_type ORDER BY us) AS pus
      FROM (SELECT DISTINCT run_uuid, robot_id, sensor_type, us FROM clean
            WHERE robot_id IN ('1', '2') AND sensor_type IN ('encoder', 'load_cell')))
WHERE (us - pus) / 1000.0 > 100
