SELECT run_id, chunk_id, memory_bytes / 1048576 AS memory_mb FROM readings
