SELECT run_uuid,
  quantile_cont(v1, 0.5) FILTER (WHERE v1 IS NOT NULL AND NOT isnan(v1)) AS v1_p50,
  quantile_cont(v1, 0.95) FILTER (WHERE v1 IS NOT NULL AND NOT isnan(v1)) AS v1_p95,
  quantile_cont(v1, 0.99) FILTER (WHERE v1 IS NOT NULL AND NOT isnan(v1)) AS v1_p99,
  quantile_cont(v2, 0.5) FILTER (WHERE v2 IS NOT NULL AND NOT isnan(v2)) AS v2_p50,
  quantile_cont(v2, 0.95) FILTER (WHERE v2 IS NOT NULL AND NOT isnan(v2)) AS v2_p95,
  quantile_cont(v2, 0.99) FILTER (WHERE v2 IS NOT NULL AND NOT isnan(v2)) AS v2_p99
FROM kin GROUP BY run_uuid
