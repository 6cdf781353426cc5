SELECT t AS time, vx_1, vy_1, vz_1, vx_2, vy_2, vz_2,
       x_1_displacement, y_1_displacement, z_1_displacement, x_2_displacement, y_2_displacement, z_2_displacement,
       run_uuid
FROM kin
