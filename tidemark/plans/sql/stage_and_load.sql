-- every collection upserted into the collections target by collection_id
WITH batch AS (
    SELECT id AS collection_id, name AS collection_name, created_at AS created, updated_at AS updated
    FROM collections)
SELECT t.* FROM dw_collections t
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.collection_id = t.collection_id)
UNION ALL
SELECT * FROM batch
