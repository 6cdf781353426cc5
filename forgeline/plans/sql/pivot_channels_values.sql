SELECT t AS time, run_uuid,
  CASE WHEN channel = 'fx_1' THEN value END AS fx_1, CASE WHEN channel = 'fx_2' THEN value END AS fx_2,
  CASE WHEN channel = 'fy_1' THEN value END AS fy_1, CASE WHEN channel = 'fy_2' THEN value END AS fy_2,
  CASE WHEN channel = 'fz_1' THEN value END AS fz_1, CASE WHEN channel = 'fz_2' THEN value END AS fz_2,
  CASE WHEN channel = 'x_1' THEN value END AS x_1, CASE WHEN channel = 'x_2' THEN value END AS x_2,
  CASE WHEN channel = 'y_1' THEN value END AS y_1, CASE WHEN channel = 'y_2' THEN value END AS y_2,
  CASE WHEN channel = 'z_1' THEN value END AS z_1, CASE WHEN channel = 'z_2' THEN value END AS z_2
FROM clean
