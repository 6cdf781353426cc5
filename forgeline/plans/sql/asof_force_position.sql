SELECT run_uuid, robot_id, make_timestamp(us) AS time, fx, fy, fz, x, y, z,
       make_timestamp(pt) AS position_time, (us - pt) / 1000.0 AS lag_ms
FROM (
  SELECT *,
    last_value(x0 IGNORE NULLS) OVER w AS x, last_value(y0 IGNORE NULLS) OVER w AS y, last_value(z0 IGNORE NULLS) OVER w AS z,
    last_value(CASE WHEN x0 IS NOT NULL OR y0 IS NOT NULL OR z0 IS NOT NULL THEN us END IGNORE NULLS) OVER w AS pt
  FROM (SELECT run_uuid, robot_id, us,
          min(value) FILTER (WHERE field = 'fx') AS fx, min(value) FILTER (WHERE field = 'fy') AS fy,
          min(value) FILTER (WHERE field = 'fz') AS fz, min(value) FILTER (WHERE field = 'x') AS x0,
          min(value) FILTER (WHERE field = 'y') AS y0, min(value) FILTER (WHERE field = 'z') AS z0
        FROM clean WHERE robot_id IN ('1', '2') AND value IS NOT NULL
        GROUP BY run_uuid, robot_id, us)
  WINDOW w AS (PARTITION BY run_uuid, robot_id ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE fx IS NOT NULL OR fy IS NOT NULL OR fz IS NOT NULL
