SELECT run_uuid, robot_id,
  min(value) FILTER (WHERE field = 'x' AND value IS NOT NULL AND NOT isnan(value)) AS x_min,
  max(value) FILTER (WHERE field = 'x' AND value IS NOT NULL AND NOT isnan(value)) AS x_max,
  min(value) FILTER (WHERE field = 'y' AND value IS NOT NULL AND NOT isnan(value)) AS y_min,
  max(value) FILTER (WHERE field = 'y' AND value IS NOT NULL AND NOT isnan(value)) AS y_max,
  min(value) FILTER (WHERE field = 'z' AND value IS NOT NULL AND NOT isnan(value)) AS z_min,
  max(value) FILTER (WHERE field = 'z' AND value IS NOT NULL AND NOT isnan(value)) AS z_max
FROM clean WHERE field IN ('x', 'y', 'z') AND robot_id IN ('1', '2')
GROUP BY run_uuid, robot_id
