WITH instants AS (
  SELECT c.run_uuid, c.robot_id, c.us,
    min(value) FILTER (WHERE c.field = 'fx') AS fx, min(value) FILTER (WHERE c.field = 'fy') AS fy,
    min(value) FILTER (WHERE c.field = 'fz') AS fz, min(value) FILTER (WHERE c.field = 'x') AS x,
    min(value) FILTER (WHERE c.field = 'y') AS y, min(value) FILTER (WHERE c.field = 'z') AS z
  FROM clean c JOIN channel_limits l ON l.channel = c.channel
  WHERE c.value BETWEEN l.min_value AND l.max_value
  GROUP BY c.run_uuid, c.robot_id, c.us),
depths AS (
  SELECT *, min(z) OVER w AS low,
         first_value(z IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS z0
  FROM instants WINDOW w AS (PARTITION BY run_uuid, robot_id ORDER BY us)),
layered AS (
  SELECT *, dense_rank() OVER (PARTITION BY run_uuid, robot_id ORDER BY coalesce(floor(z0 - low), 0)) AS layer
  FROM depths WHERE z0 IS NOT NULL),
moves AS (
  SELECT run_uuid, robot_id, layer,
         sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2 + (z - lag(z) OVER w) ** 2) AS mm
  FROM layered WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
  WINDOW w AS (PARTITION BY run_uuid, robot_id, layer ORDER BY us)),
lengths AS (SELECT run_uuid, robot_id, layer, sum(mm) AS mm FROM moves GROUP BY ALL),
forces AS (
  SELECT run_uuid, robot_id, layer, count(f) AS force_points, avg(f) AS mean_force_n, max(f) AS peak_force_n,
         make_timestamp(arg_max(us, (f, -us)) FILTER (WHERE f IS NOT NULL)) AS peak_time
  FROM (SELECT *, abs(fx) + abs(fy) + abs(fz) AS f FROM layered) GROUP BY ALL)
SELECT run_uuid, robot_id, CAST(layer AS INTEGER) AS layer, coalesce(mm, 0) AS path_length_mm, force_points,
       mean_force_n, peak_force_n, peak_time
FROM forces LEFT JOIN lengths USING (run_uuid, robot_id, layer)
