WITH spans AS (SELECT run_uuid, min(us) AS s, max(us) AS e FROM obs GROUP BY run_uuid)
SELECT a.run_uuid AS run_a, b.run_uuid AS run_b, make_timestamp(greatest(a.s, b.s)) AS overlap_start,
       make_timestamp(least(a.e, b.e)) AS overlap_end, (least(a.e, b.e) - greatest(a.s, b.s)) // 1000 AS overlap_ms
FROM spans a JOIN spans b ON CAST(a.run_uuid AS HUGEINT) < CAST(b.run_uuid AS HUGEINT)
  AND a.s <= b.e AND b.s <= a.e
