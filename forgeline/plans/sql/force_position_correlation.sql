SELECT run_uuid,
  count(*) FILTER (WHERE ok1) AS n_1,
  CASE WHEN count(*) FILTER (WHERE ok1) >= 2 AND var_pop(f1) FILTER (WHERE ok1) > 0 AND var_pop(z_1) FILTER (WHERE ok1) > 0
       THEN corr(f1, z_1) FILTER (WHERE ok1) END AS corr_f1_z1,
  count(*) FILTER (WHERE ok2) AS n_2,
  CASE WHEN count(*) FILTER (WHERE ok2) >= 2 AND var_pop(f2) FILTER (WHERE ok2) > 0 AND var_pop(z_2) FILTER (WHERE ok2) > 0
       THEN corr(f2, z_2) FILTER (WHERE ok2) END AS corr_f2_z2
FROM (SELECT *, f1 IS NOT NULL AND z_1 IS NOT NULL AND NOT isnan(f1) AND NOT isnan(z_1) AS ok1,
                f2 IS NOT NULL AND z_2 IS NOT NULL AND NOT isnan(f2) AND NOT isnan(z_2) AS ok2 FROM kin)
GROUP BY run_uuid
