SELECT t AS time, vx_1, vy_1, vz_1, vx_2, vy_2, vz_2, ax_1, ay_1, az_1, ax_2, ay_2, az_2,
       v1, v2, ax_1 + ay_1 + az_1 AS a1, ax_2 + ay_2 + az_2 AS a2, f1, f2, run_uuid
FROM kin
