SELECT run_uuid, '1' AS robot_id,
       (coalesce(sum(x_1_displacement), 0) + coalesce(sum(y_1_displacement), 0) + coalesce(sum(z_1_displacement), 0)) / 1000 AS axis_distance_m,
       coalesce(sum(sqrt(x_1_displacement * x_1_displacement + y_1_displacement * y_1_displacement + z_1_displacement * z_1_displacement)), 0) / 1000 AS path_length_m
FROM kin GROUP BY run_uuid
UNION ALL
SELECT run_uuid, '2' AS robot_id,
       (coalesce(sum(x_2_displacement), 0) + coalesce(sum(y_2_displacement), 0) + coalesce(sum(z_2_displacement), 0)) / 1000,
       coalesce(sum(sqrt(x_2_displacement * x_2_displacement + y_2_displacement * y_2_displacement + z_2_displacement * z_2_displacement)), 0) / 1000
FROM kin GROUP BY run_uuid
