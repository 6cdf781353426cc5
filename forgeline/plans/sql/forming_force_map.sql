WITH instants AS (
  SELECT c.run_uuid, c.robot_id, c.us,
    min(value) FILTER (WHERE c.field = 'fx') AS fx, min(value) FILTER (WHERE c.field = 'fy') AS fy,
    min(value) FILTER (WHERE c.field = 'fz') AS fz, min(value) FILTER (WHERE c.field = 'x') AS x,
    min(value) FILTER (WHERE c.field = 'y') AS y, min(value) FILTER (WHERE c.field = 'z') AS z
  FROM clean c JOIN channel_limits l ON l.channel = c.channel
  WHERE c.value BETWEEN l.min_value AND l.max_value
  GROUP BY c.run_uuid, c.robot_id, c.us),
pairs AS (
  SELECT run_uuid, robot_id, abs(fx) + abs(fy) + abs(fz) AS force, last_value(x IGNORE NULLS) OVER w AS x,
         last_value(y IGNORE NULLS) OVER w AS y, last_value(z IGNORE NULLS) OVER w AS z
  FROM instants
  WINDOW w AS (PARTITION BY run_uuid, robot_id ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_uuid, robot_id, CAST(floor(x / 10) AS BIGINT) AS cell_x, CAST(floor(y / 10) AS BIGINT) AS cell_y,
       count(*) AS pairs, avg(force) AS mean_force_n, max(force) AS peak_force_n, min(z) AS deepest_mm
FROM pairs WHERE force IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
GROUP BY ALL
