WITH idle AS (
  SELECT run_uuid, (max(us) - min(us)) // 1000 AS duration_ms
  FROM (SELECT *, sum(CASE WHEN still AND NOT coalesce(prev_still, false) THEN 1 ELSE 0 END)
                    OVER (PARTITION BY run_uuid ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
        FROM (SELECT *, lag(still) OVER (PARTITION BY run_uuid ORDER BY us) AS prev_still
              FROM (SELECT run_uuid, us,
                      (v1 IS NOT NULL OR v2 IS NOT NULL) AND coalesce(v1 <= 0.01, true) AND coalesce(v2 <= 0.01, true) AS still
                    FROM kin)))
  WHERE still GROUP BY run_uuid, grp HAVING max(us) - min(us) >= 500000),
rt AS (SELECT run_uuid, round(((max(us) - min(us)) // 1000) / 1000, 5) AS run_time FROM kin GROUP BY run_uuid)
SELECT rt.run_uuid, rt.run_time, count(idle.run_uuid) AS idle_periods,
       coalesce(sum(idle.duration_ms), 0) / 1000 AS idle_s,
       rt.run_time - coalesce(sum(idle.duration_ms), 0) / 1000 AS moving_s,
       CASE WHEN rt.run_time <> 0 THEN (coalesce(sum(idle.duration_ms), 0) / 1000) / rt.run_time END AS idle_share
FROM rt LEFT JOIN idle USING (run_uuid) GROUP BY rt.run_uuid, rt.run_time
