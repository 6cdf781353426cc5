SELECT q.request_id, q.run_uuid, q.action, s.run_uuid IS NOT NULL AS found,
       coalesce(s.samples, 0) AS samples, s.run_start_time, s.run_stop_time
FROM (SELECT request_id, trim(run_uuid, ws.chars) AS run_uuid, lower(trim(action, ws.chars)) AS action
      FROM run_requests, ws) q
LEFT JOIN (SELECT run_uuid, count(*) AS samples, min(t) AS run_start_time, max(t) AS run_stop_time
           FROM obs GROUP BY run_uuid) s USING (run_uuid)
