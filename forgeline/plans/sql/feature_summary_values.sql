SELECT run_uuid, sum(vx_1) AS total_vx_1, sum(vy_1) AS total_vy_1, sum(vz_1) AS total_vz_1,
       sum(vx_2) AS total_vx_2, sum(vy_2) AS total_vy_2, sum(vz_2) AS total_vz_2,
       sum(v1) AS total_v1, sum(v2) AS total_v2, sum(f1) AS total_f1, sum(f2) AS total_f2
FROM kin GROUP BY run_uuid
