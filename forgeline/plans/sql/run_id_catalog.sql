SELECT run_uuid AS run_uuid_raw, CAST(CAST(run_uuid AS HUGEINT) AS VARCHAR) AS run_uuid, count(*) AS readings,
       run_uuid < 9223372036854775808.0 AS fits_signed_64,
       CAST(min(CAST(time AS TIMESTAMPTZ)) AS TIMESTAMP) AS first_time,
       CAST(max(CAST(time AS TIMESTAMPTZ)) AS TIMESTAMP) AS last_time
FROM readings GROUP BY run_uuid
