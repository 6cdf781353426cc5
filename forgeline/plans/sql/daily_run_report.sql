WITH per_run AS (
  SELECT s.*, c.raw_rows, CAST(s.run_start_time AS DATE) AS day FROM (
    SELECT run_uuid, min(t) AS run_start_time, round(((max(us) - min(us)) // 1000) / 1000, 5) AS run_time,
           (coalesce(sum(x_1_displacement), 0) + coalesce(sum(y_1_displacement), 0) + coalesce(sum(z_1_displacement), 0)
            + coalesce(sum(x_2_displacement), 0) + coalesce(sum(y_2_displacement), 0)) / 1000 AS dist
    FROM kin GROUP BY run_uuid) s
  JOIN (SELECT CAST(CAST(run_uuid AS HUGEINT) AS VARCHAR) AS run_uuid, count(*) AS raw_rows FROM readings GROUP BY 1) c
  USING (run_uuid))
SELECT day, count(*) AS runs, sum(run_time) AS total_run_time_s, sum(dist) AS total_distance_m, CAST(sum(raw_rows) AS BIGINT) AS raw_readings
FROM per_run GROUP BY ROLLUP (day)
