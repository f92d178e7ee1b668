-- every collection transformed into a new collections target
SELECT id AS collection_id, name AS collection_name, created_at AS created, updated_at AS updated
FROM collections
