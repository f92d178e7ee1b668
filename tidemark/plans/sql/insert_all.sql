-- bag union of the collections target and every transformed collection
SELECT * FROM dw_collections
UNION ALL
SELECT id AS collection_id, name AS collection_name, created_at AS created, updated_at AS updated
FROM collections
