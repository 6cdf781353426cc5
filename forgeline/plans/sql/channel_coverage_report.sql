SELECT s.run_uuid, s.channel,
       coalesce(r.readings, 0) AS readings, coalesce(r.null_values, 0) AS null_values,
       coalesce(r.nan_values, 0) AS nan_values, coalesce(r.conflict_instants, 0) AS conflict_instants,
       r.first_time, r.last_time, s.observed_samples, s.filled_samples, s.null_samples
FROM (
  SELECT f.run_uuid, ch.channel,
         count(*) FILTER (WHERE ch.o IS NOT NULL) AS observed_samples,
         count(*) FILTER (WHERE ch.o IS NULL AND ch.v IS NOT NULL) AS filled_samples,
         count(*) FILTER (WHERE ch.v IS NULL) AS null_samples
  FROM filled f JOIN obs o USING (run_uuid, us),
  LATERAL (VALUES ('fx_1', o.fx_1, f.fx_1), ('fx_2', o.fx_2, f.fx_2), ('fy_1', o.fy_1, f.fy_1), ('fy_2', o.fy_2, f.fy_2),
                  ('fz_1', o.fz_1, f.fz_1), ('fz_2', o.fz_2, f.fz_2), ('x_1', o.x_1, f.x_1), ('x_2', o.x_2, f.x_2),
                  ('y_1', o.y_1, f.y_1), ('y_2', o.y_2, f.y_2), ('z_1', o.z_1, f.z_1), ('z_2', o.z_2, f.z_2)) ch(channel, o, v)
  GROUP BY f.run_uuid, ch.channel
) s
LEFT JOIN (
  SELECT run_uuid, channel, sum(n) AS readings, sum(nulls) AS null_values, sum(nans) AS nan_values,
         count(*) FILTER (WHERE dv >= 2) AS conflict_instants, make_timestamp(min(us)) AS first_time,
         make_timestamp(max(us)) AS last_time
  FROM (SELECT run_uuid, channel, us, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS nulls,
               count(*) FILTER (WHERE isnan(value)) AS nans, count(DISTINCT value) AS dv
        FROM clean GROUP BY run_uuid, channel, us)
  GROUP BY run_uuid, channel
) r USING (run_uuid, channel)
