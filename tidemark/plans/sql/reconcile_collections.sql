-- collections whose warehouse rows are missing, extra or stale against the renamed source
WITH src AS (
    SELECT id AS collection_id, name AS collection_name, created_at AS created, updated_at AS updated
    FROM collections),
tgt AS (SELECT * FROM dw_collections WHERE collection_id IS NOT NULL),
counts AS (SELECT collection_id, count(*) AS target_rows FROM tgt GROUP BY collection_id),
stale AS (
    SELECT DISTINCT t.collection_id FROM tgt t JOIN src s ON s.collection_id = t.collection_id
    WHERE t.collection_name IS DISTINCT FROM s.collection_name
       OR t.created IS DISTINCT FROM s.created OR t.updated IS DISTINCT FROM s.updated)
SELECT s.collection_id, 'missing' AS status, 0 AS target_rows FROM src s
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.collection_id = s.collection_id)
UNION ALL
SELECT c.collection_id, 'extra', c.target_rows FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.collection_id = c.collection_id)
UNION ALL
SELECT c.collection_id, 'stale', c.target_rows FROM counts c
JOIN stale st ON st.collection_id = c.collection_id
