WITH v AS (SELECT * FROM clean WHERE channel IN ('fx_1','fx_2','fy_1','fy_2','fz_1','fz_2','x_1','x_2','y_1','y_2','z_1','z_2')
             AND value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT run_uuid, channel, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY run_uuid, channel)
SELECT v.run_uuid, v.channel, v.t AS time, v.value, q.q1, q.q3
FROM v JOIN q USING (run_uuid, channel)
WHERE v.value < q.q1 - 3 * (q.q3 - q.q1) OR v.value > q.q3 + 3 * (q.q3 - q.q1)
