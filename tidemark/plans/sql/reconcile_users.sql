-- accounts whose warehouse rows are missing, extra or stale against the transformed source
WITH src AS (
    SELECT user_id, CASE gender WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE 'unknown' END AS gender,
           partnership, last_login, created, last_updated
    FROM shop_users),
tgt AS (SELECT * FROM dw_users WHERE user_id IS NOT NULL),
counts AS (SELECT user_id, count(*) AS target_rows FROM tgt GROUP BY user_id),
stale AS (
    SELECT DISTINCT t.user_id FROM tgt t JOIN src s ON s.user_id = t.user_id
    WHERE t.gender IS DISTINCT FROM s.gender OR t.partnership IS DISTINCT FROM s.partnership
       OR t.last_login IS DISTINCT FROM s.last_login OR t.created IS DISTINCT FROM s.created
       OR t.last_updated IS DISTINCT FROM s.last_updated)
SELECT s.user_id, 'missing' AS status, 0 AS target_rows FROM src s
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.user_id = s.user_id)
UNION ALL
SELECT c.user_id, 'extra', c.target_rows FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.user_id = c.user_id)
UNION ALL
SELECT c.user_id, 'stale', c.target_rows FROM counts c JOIN stale st ON st.user_id = c.user_id
