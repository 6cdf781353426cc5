SELECT f.run_uuid, f.t AS time, ch.channel, split_part(ch.channel, '_', 2) AS robot_id,
       CASE WHEN ch.channel LIKE 'f%' THEN 'force' ELSE 'position' END AS quantity,
       right(split_part(ch.channel, '_', 1), 1) AS axis, ch.v AS value, ch.o IS NOT NULL AS observed
FROM filled f JOIN obs o USING (run_uuid, us),
LATERAL (VALUES ('fx_1', o.fx_1, f.fx_1), ('fx_2', o.fx_2, f.fx_2), ('fy_1', o.fy_1, f.fy_1), ('fy_2', o.fy_2, f.fy_2),
                ('fz_1', o.fz_1, f.fz_1), ('fz_2', o.fz_2, f.fz_2), ('x_1', o.x_1, f.x_1), ('x_2', o.x_2, f.x_2),
                ('y_1', o.y_1, f.y_1), ('y_2', o.y_2, f.y_2), ('z_1', o.z_1, f.z_1), ('z_2', o.z_2, f.z_2)) ch(channel, o, v)
WHERE ch.v IS NOT NULL
