WITH sizes AS (SELECT unnest([100, 1000, 10000, 100000])::BIGINT AS chunk_size),
chunks AS (
    SELECT chunk_size, count(*) FILTER (located) AS n_located, count(*) FILTER (loadable) AS n_sound
    FROM (SELECT place, located, loadable, unnest((SELECT list(chunk_size) FROM sizes)) AS chunk_size FROM dump)
    GROUP BY chunk_size, place // chunk_size
)
SELECT chunk_size, count(n_located) AS n_chunks, count(*) FILTER (n_located = 0) AS n_empty,
    count(*) FILTER (n_sound < n_located) AS n_failed,
    coalesce(sum(n_sound) FILTER (n_sound = n_located), 0)::BIGINT AS rows_loaded,
    coalesce(sum(n_sound) FILTER (n_sound < n_located), 0)::BIGINT AS rows_held_back
FROM sizes LEFT JOIN chunks USING (chunk_size)
GROUP BY chunk_size
