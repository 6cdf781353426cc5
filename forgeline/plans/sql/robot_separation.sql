SELECT run_uuid, count(*) AS samples_used, min(sep) AS min_separation_mm, arg_min(t, (sep, us)) AS min_time,
       max(sep) AS max_separation_mm, avg(sep) AS mean_separation_mm
FROM (SELECT run_uuid, t, us, sqrt((x_1 - x_2) * (x_1 - x_2) + (y_1 - y_2) * (y_1 - y_2) + (z_1 - z_2) * (z_1 - z_2)) AS sep
      FROM filled
      WHERE x_1 IS NOT NULL AND y_1 IS NOT NULL AND z_1 IS NOT NULL AND x_2 IS NOT NULL AND y_2 IS NOT NULL AND z_2 IS NOT NULL
        AND NOT isnan(x_1) AND NOT isnan(y_1) AND NOT isnan(z_1) AND NOT isnan(x_2) AND NOT isnan(y_2) AND NOT isnan(z_2))
GROUP BY run_uuid
