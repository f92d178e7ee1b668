-- users target after upserting new and changed accounts
WITH mark AS (SELECT max(user_id) AS last_id, max(last_updated) AS last_updated FROM dw_users),
delta AS (
    SELECT s.* FROM shop_users s, mark m
    WHERE m.last_id IS NULL OR s.user_id > m.last_id OR s.last_updated > m.last_updated),
batch AS (
    SELECT user_id, CASE gender WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE 'unknown' END AS gender,
           partnership, last_login, created, last_updated
    FROM delta)
SELECT t.* FROM dw_users t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.user_id = t.user_id)
UNION ALL
SELECT * FROM batch
