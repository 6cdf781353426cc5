SELECT run_uuid, make_timestamp((us // 1000000) * 1000000) AS second, count(*) AS samples,
  avg(fx_1) AS fx_1, avg(fx_2) AS fx_2, avg(fy_1) AS fy_1, avg(fy_2) AS fy_2, avg(fz_1) AS fz_1, avg(fz_2) AS fz_2,
  avg(x_1) AS x_1, avg(x_2) AS x_2, avg(y_1) AS y_1, avg(y_2) AS y_2, avg(z_1) AS z_1, avg(z_2) AS z_2
FROM filled GROUP BY run_uuid, us // 1000000
