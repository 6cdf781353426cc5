SELECT run_uuid, t AS time,
  coalesce(fx_1, p_fx_1 + (n_fx_1 - p_fx_1) * (us - tp_fx_1) / (tn_fx_1 - tp_fx_1), p_fx_1) AS fx_1,
  coalesce(fx_2, p_fx_2 + (n_fx_2 - p_fx_2) * (us - tp_fx_2) / (tn_fx_2 - tp_fx_2), p_fx_2) AS fx_2,
  coalesce(fy_1, p_fy_1 + (n_fy_1 - p_fy_1) * (us - tp_fy_1) / (tn_fy_1 - tp_fy_1), p_fy_1) AS fy_1,
  coalesce(fy_2, p_fy_2 + (n_fy_2 - p_fy_2) * (us - tp_fy_2) / (tn_fy_2 - tp_fy_2), p_fy_2) AS fy_2,
  coalesce(fz_1, p_fz_1 + (n_fz_1 - p_fz_1) * (us - tp_fz_1) / (tn_fz_1 - tp_fz_1), p_fz_1) AS fz_1,
  coalesce(fz_2, p_fz_2 + (n_fz_2 - p_fz_2) * (us - tp_fz_2) / (tn_fz_2 - tp_fz_2), p_fz_2) AS fz_2,
  coalesce(x_1, p_x_1 + (n_x_1 - p_x_1) * (us - tp_x_1) / (tn_x_1 - tp_x_1), p_x_1) AS x_1,
  coalesce(x_2, p_x_2 + (n_x_2 - p_x_2) * (us - tp_x_2) / (tn_x_2 - tp_x_2), p_x_2) AS x_2,
  coalesce(y_1, p_y_1 + (n_y_1 - p_y_1) * (us - tp_y_1) / (tn_y_1 - tp_y_1), p_y_1) AS y_1,
  coalesce(y_2, p_y_2 + (n_y_2 - p_y_2) * (us - tp_y_2) / (tn_y_2 - tp_y_2), p_y_2) AS y_2,
  coalesce(z_1, p_z_1 + (n_z_1 - p_z_1) * (us - tp_z_1) / (tn_z_1 - tp_z_1), p_z_1) AS z_1,
  coalesce(z_2, p_z_2 + (n_z_2 - p_z_2) * (us - tp_z_2) / (tn_z_2 - tp_z_2), p_z_2) AS z_2
FROM (SELECT *,
  last_value(fx_1 IGNORE NULLS) OVER past AS p_fx_1, first_value(fx_1 IGNORE NULLS) OVER ahead AS n_fx_1, last_value(CASE WHEN fx_1 IS NOT NULL THEN us END IGNORE NULLS) OVER past AS tp_fx_1, first_value(CASE WHEN fx_1 IS NOT NULL THEN us END IGNORE NULLS) OVER ahead AS tn_fx_1,
  last_value(fx_2 IGNORE NULLS) OVER past AS p_fx_2, first_value(fx_2 IGNORE NULLS) OVER ahead AS n_fx_2, last_value(CASE WHEN fx_2 IS NOT NULL THEN us END IGNORE NULLS) OVER past AS tp_fx_2, first_value(CASE WHEN fx_2 IS NOT NULL THEN us END IGNORE NULLS) OVER ahead AS tn_fx_2,
  last_value(fy_1 IGNORE NULLS) OVER past AS p_fy_1, first_value(fy_1 IGNORE NULLS) OVER ahead AS n_fy_1, last_value(CASE WHEN fy_1 IS NOT NULL THEN us END IGNORE NULLS) OVER past AS tp_fy_1, first_value(CASE WHEN fy_1 IS NOT NULL THEN us END IGNORE NULLS) OVER ahead AS tn_fy_1,
  last_value(fy_2 IGNORE NULLS) OVER past AS p_fy_2, first_value(fy_2 IGNORE NULLS) OVER ahead AS n_fy_2, last_value(CASE WHEN fy_2 IS NOT NULL THEN us END IGNORE NULLS) OVER past AS tp_fy_2, first_value(CASE WHEN fy_2 IS NOT NULL THEN us END IGNORE NULLS) OVER ahead AS tn_fy_2,
  last_value(fz_1 IGNORE NULLS) OVER past AS p_fz_1, first_value(fz_1 IGNORE NULLS) OVER ahead AS n_fz_1, last_value(CASE WHEN fz_1 IS NOT NULL THEN us END IGNORE NULLS) OVER past AS tp_fz_1, first_value(CASE WHEN fz_1 IS NOT NULL THEN us END IGNORE NULLS) OVER ahead AS tn_fz_1,
  last_value(fz_2 IGNORE NULLS) OVER past AS p_fz_2, first_value(fz_2 IGNORE NULLS) OVER ahead AS n_fz_2, last_value(CASE WHEN fz_2 IS NOT NULL THEN us END IGNORE NULLS) OVER past AS tp_fz_2, first_value(CASE WHEN fz_2 IS NOT NULL THEN us END IGNORE NULLS) OVER ahead AS tn_fz_2,
  last_value(x_1 IGNORE NULLS) OVER past AS p_x_1, first_value(x_1 IGNORE NULLS) OVER ahead AS n_x_1, last_value(CASE WHEN x_1 IS NOT NULL THEN us END IGNORE NULLS) OVER past AS tp_x_1, first_value(CASE WHEN x_1 IS NOT NULL THEN us END IGNORE NULLS) OVER ahead AS tn_x_1,
  last_value(x_2 IGNORE NULLS) OVER past AS p_x_2, first_value(x_2 IGNORE NULLS) OVER ahead AS n_x_2, last_value(CASE WHEN x_2 IS NOT NULL THEN us END IGNORE NULLS) OVER past AS tp_x_2, first_value(CASE WHEN x_2 IS NOT NULL THEN us END IGNORE NULLS) OVER ahead AS tn_x_2,
  last_value(y_1 IGNORE NULLS) OVER past AS p_y_1, first_value(y_1 IGNORE NULLS) OVER ahead AS n_y_1, last_value(CASE WHEN y_1 IS NOT NULL THEN us END IGNORE NULLS) OVER past AS tp_y_1, first_value(CASE WHEN y_1 IS NOT NULL THEN us END IGNORE NULLS) OVER ahead AS tn_y_1,
  last_value(y_2 IGNORE NULLS) OVER past AS p_y_2, first_value(y_2 IGNORE NULLS) OVER ahead AS n_y_2, last_value(CASE WHEN y_2 IS NOT NULL THEN us END IGNORE NULLS) OVER past AS tp_y_2, first_value(CASE WHEN y_2 IS NOT NULL THEN us END IGNORE NULLS) OVER ahead AS tn_y_2,
  last_value(z_1 IGNORE NULLS) OVER past AS p_z_1, first_value(z_1 IGNORE NULLS) OVER ahead AS n_z_1, last_value(CASE WHEN z_1 IS NOT NULL THEN us END IGNORE NULLS) OVER past AS tp_z_1, first_value(CASE WHEN z_1 IS NOT NULL THEN us END IGNORE NULLS) OVER ahead AS tn_z_1,
  last_value(z_2 IGNORE NULLS) OVER past AS p_z_2, first_value(z_2 IGNORE NULLS) OVER ahead AS n_z_2, last_value(CASE WHEN z_2 IS NOT NULL THEN us END IGNORE NULLS) OVER past AS tp_z_2, first_value(CASE WHEN z_2 IS NOT NULL THEN us END IGNORE NULLS) OVER ahead AS tn_z_2
FROM obs
WINDOW past AS (PARTITION BY run_uuid ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       ahead AS (PARTITION BY run_uuid ORDER BY us ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
