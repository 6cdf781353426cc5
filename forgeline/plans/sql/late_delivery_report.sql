WITH rows_all AS (
  SELECT 0 AS src, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS batch_id, 0 AS seq,
         CAST(CAST(run_uuid AS HUGEINT) AS VARCHAR) AS run_uuid,
         (time, value, field, robot_id, run_uuid, sensor_type) AS content, try_cast(time AS TIMESTAMPTZ) AS t
  FROM readings
  UNION ALL
  SELECT 1, d.landed_at, d.batch_id, b.seq, CAST(CAST(d.run_uuid AS HUGEINT) AS VARCHAR),
         (d.time, d.value, d.field, d.robot_id, d.run_uuid, d.sensor_type),
         CASE WHEN regexp_matches(d.time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)$')
              THEN try_cast(d.time AS TIMESTAMPTZ) END
  FROM delivered_readings d
  JOIN (SELECT batch_id, row_number() OVER (ORDER BY min(landed_at), batch_id) AS seq FROM delivered_readings GROUP BY batch_id) b
  USING (batch_id)),
firsts AS (SELECT run_uuid, content, min(seq) AS seq, min(t) AS t FROM rows_all WHERE t IS NOT NULL GROUP BY run_uuid, content),
per_run_seq AS (SELECT run_uuid, seq, max(t) AS mx FROM firsts GROUP BY run_uuid, seq),
prior AS (SELECT run_uuid, seq,
            max(mx) OVER (PARTITION BY run_uuid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
            min(seq) OVER (PARTITION BY run_uuid) AS first_seq FROM per_run_seq),
app AS (SELECT f.*, p.prior_max, p.first_seq FROM firsts f JOIN prior p USING (run_uuid, seq) WHERE f.seq > 0),
batches AS (SELECT batch_id, min(landed_at) AS landed_at, row_number() OVER (ORDER BY min(landed_at), batch_id) AS seq,
                   count(*) AS rows FROM delivered_readings GROUP BY batch_id),
bad AS (SELECT batch_id, count(*) FILTER (WHERE t IS NULL) AS bad_time_rows FROM rows_all WHERE src = 1 GROUP BY batch_id),
newp AS (SELECT seq, count(*) AS new_rows, count(*) FILTER (WHERE t < prior_max) AS late_rows,
                count(DISTINCT CASE WHEN first_seq = seq THEN run_uuid END) AS new_runs FROM app GROUP BY seq)
SELECT b.batch_id, CAST(b.landed_at AS TIMESTAMP) AS landed_at, b.rows, bad.bad_time_rows,
       b.rows - bad.bad_time_rows - coalesce(n.new_rows, 0) AS resent_rows, coalesce(n.new_rows, 0) AS new_rows,
       coalesce(n.late_rows, 0) AS late_rows, coalesce(n.new_runs, 0) AS new_runs
FROM batches b JOIN bad USING (batch_id) LEFT JOIN newp n USING (seq)
