SELECT table_name, run_id, count(*) AS files, sum(size_bytes)::bigint AS size_bytes, max(written_at) AS last_written
FROM staged_files f
GROUP BY table_name, run_id
HAVING max(written_at) < (SELECT max(published_at) FROM target_versions v WHERE v.table_name = f.table_name)
