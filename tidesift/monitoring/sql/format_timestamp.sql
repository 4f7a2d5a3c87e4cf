SELECT run_id, chunk_id, replace(strftime(ended_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso,
    strftime(ended_at, '%Y%m%d_%H%M%S') AS compact
FROM readings
