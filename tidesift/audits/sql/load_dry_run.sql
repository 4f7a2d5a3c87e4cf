SELECT dataset_id, count(*) AS rows_read, count(*) FILTER (NOT located) AS rows_dropped,
    count(*) FILTER (located AND faulty) AS rows_faulty, count(*) FILTER (loadable AND chunk_fails) AS rows_held_back,
    count(*) FILTER (located AND NOT chunk_fails) AS rows_loaded
FROM dump
GROUP BY dataset_id
