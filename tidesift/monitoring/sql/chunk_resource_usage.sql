WITH lines AS (SELECT DISTINCT run_id, IF(json_valid(line), line, '{}') AS event FROM task_events),
listings AS (
    SELECT run_id, (event ->> 'Job ID')::BIGINT AS job_id, unnest((event -> 'Stage IDs')::BIGINT[]) AS stage_id,
        TRY_CAST(regexp_extract(event ->> '$.Properties."spark.jobGroup.id"', '^chunk-(\d+)$', 1) AS BIGINT) AS chunk_id
    FROM lines
    WHERE (event ->> 'Event') = 'SparkListenerJobStart'
),
owners AS (FROM listings QUALIFY row_number() OVER (PARTITION BY run_id, stage_id ORDER BY job_id) = 1),
tasks AS (
    SELECT run_id, (event ->> 'Stage ID')::BIGINT AS stage_id,
        (event -> 'Task Metrics' ->> 'Executor Run Time')::BIGINT AS run_millis,
        (event -> 'Task Metrics' ->> 'Executor CPU Time')::BIGINT AS cpu_nanos,
        (event -> 'Task Metrics' ->> 'Peak Execution Memory')::BIGINT AS peak_bytes
    FROM lines
    WHERE (event ->> 'Event') = 'SparkListenerTaskEnd'
)
SELECT run_id, chunk_id, count(*) AS n_tasks,
    IF(sum(run_millis) > 0, sum(cpu_nanos) / sum(run_millis) / 1e4, NULL) AS cpu_usage,
    max(peak_bytes) / 1048576 AS memory_mb
FROM tasks JOIN owners USING (run_id, stage_id)
WHERE chunk_id IS NOT NULL
GROUP BY run_id, chunk_id
