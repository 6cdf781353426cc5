-- Tare the load cells: every force channel counts from its first value in the run.
WITH zero AS (
  SELECT run_uuid,
         min_by(fx_1, time) FILTER (WHERE fx_1 IS NOT NULL) AS fx_1,
         min_by(fy_1, time) FILTER (WHERE fy_1 IS NOT NULL) AS fy_1,
         min_by(fz_1, time) FILTER (WHERE fz_1 IS NOT NULL) AS fz_1,
         min_by(fx_2, time) FILTER (WHERE fx_2 IS NOT NULL) AS fx_2,
         min_by(fy_2, time) FILTER (WHERE fy_2 IS NOT NULL) AS fy_2,
         min_by(fz_2, time) FILTER (WHERE fz_2 IS NOT NULL) AS fz_2
  FROM {src} GROUP BY run_uuid
)
SELECT s.* EXCEPT (fx_1, fy_1, fz_1, fx_2, fy_2, fz_2),
       s.fx_1 - zero.fx_1 AS fx_1, s.fy_1 - zero.fy_1 AS fy_1, s.fz_1 - zero.fz_1 AS fz_1,
       s.fx_2 - zero.fx_2 AS fx_2, s.fy_2 - zero.fy_2 AS fy_2, s.fz_2 - zero.fz_2 AS fz_2
FROM {src} s JOIN zero ON s.run_uuid = zero.run_uuid
