SELECT run_uuid, CAST(rank AS INTEGER) AS rank, t AS time, f1, v1, z_1
FROM (SELECT *, row_number() OVER (PARTITION BY run_uuid ORDER BY f1 DESC, us) AS rank
      FROM kin WHERE f1 IS NOT NULL AND NOT isnan(f1))
WHERE rank <= 10
