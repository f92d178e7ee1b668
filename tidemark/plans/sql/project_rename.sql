-- collections in the target's column names
SELECT id AS collection_id, name AS collection_name, created_at AS created, updated_at AS updated
FROM collections
