SELECT run_uuid, t AS time,
  coalesce(f.fx_1, first_value(o_fx_1 IGNORE NULLS) OVER w) AS fx_1, coalesce(f.fx_2, first_value(o_fx_2 IGNORE NULLS) OVER w) AS fx_2,
  coalesce(f.fy_1, first_value(o_fy_1 IGNORE NULLS) OVER w) AS fy_1, coalesce(f.fy_2, first_value(o_fy_2 IGNORE NULLS) OVER w) AS fy_2,
  coalesce(f.fz_1, first_value(o_fz_1 IGNORE NULLS) OVER w) AS fz_1, coalesce(f.fz_2, first_value(o_fz_2 IGNORE NULLS) OVER w) AS fz_2,
  coalesce(f.x_1, first_value(o_x_1 IGNORE NULLS) OVER w) AS x_1, coalesce(f.x_2, first_value(o_x_2 IGNORE NULLS) OVER w) AS x_2,
  coalesce(f.y_1, first_value(o_y_1 IGNORE NULLS) OVER w) AS y_1, coalesce(f.y_2, first_value(o_y_2 IGNORE NULLS) OVER w) AS y_2,
  coalesce(f.z_1, first_value(o_z_1 IGNORE NULLS) OVER w) AS z_1, coalesce(f.z_2, first_value(o_z_2 IGNORE NULLS) OVER w) AS z_2
FROM (SELECT f.*, o.fx_1 AS o_fx_1, o.fx_2 AS o_fx_2, o.fy_1 AS o_fy_1, o.fy_2 AS o_fy_2, o.fz_1 AS o_fz_1, o.fz_2 AS o_fz_2,
             o.x_1 AS o_x_1, o.x_2 AS o_x_2, o.y_1 AS o_y_1, o.y_2 AS o_y_2, o.z_1 AS o_z_1, o.z_2 AS o_z_2
      FROM filled f JOIN obs o USING (run_uuid, us)) f
WINDOW w AS (PARTITION BY run_uuid ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
