SELECT t AS time, ax_1, ay_1, az_1, ax_2, ay_2, az_2, run_uuid
FROM kin
