SELECT run_uuid, count(*) AS base_rows, count(*) AS feature_rows FROM obs GROUP BY run_uuid
