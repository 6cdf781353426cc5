SELECT run_uuid, min(t) AS idle_start, max(t) AS idle_end, (max(us) - min(us)) // 1000 AS duration_ms, count(*) AS samples
FROM (SELECT *, sum(CASE WHEN still AND NOT coalesce(prev_still, false) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY run_uuid ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
      FROM (SELECT *, lag(still) OVER (PARTITION BY run_uuid ORDER BY us) AS prev_still
            FROM (SELECT run_uuid, us, t,
                    (v1 IS NOT NULL OR v2 IS NOT NULL) AND coalesce(v1 <= 0.01, true) AND coalesce(v2 <= 0.01, true) AS still
                  FROM kin)))
WHERE still
GROUP BY run_uuid, grp
HAVING max(us) - min(us) >= 500000
