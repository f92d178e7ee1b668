-- collections target after upserting new and changed collections
WITH mark AS (SELECT max(collection_id) AS last_id, max(updated) AS last_updated FROM dw_collections),
delta AS (
    SELECT s.* FROM collections s, mark m
    WHERE m.last_id IS NULL OR s.id > m.last_id OR s.updated_at > m.last_updated),
batch AS (
    SELECT id AS collection_id, name AS collection_name, created_at AS created, updated_at AS updated
    FROM delta)
SELECT t.* FROM dw_collections t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.collection_id = t.collection_id)
UNION ALL
SELECT * FROM batch
