-- exact, case-sensitive gender decoding
SELECT user_id, CASE gender WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE 'unknown' END AS gender
FROM shop_users
