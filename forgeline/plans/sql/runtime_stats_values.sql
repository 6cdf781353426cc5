SELECT run_uuid, min(t) AS run_start_time, max(t) AS run_stop_time,
       round(abs((max(us) - min(us)) // 1000) / 1000, 5) AS run_time,
       (coalesce(sum(x_1_displacement), 0) + coalesce(sum(y_1_displacement), 0) + coalesce(sum(z_1_displacement), 0)
        + coalesce(sum(x_2_displacement), 0) + coalesce(sum(y_2_displacement), 0)) / 1000 AS total_distance_travelled
FROM kin GROUP BY run_uuid
