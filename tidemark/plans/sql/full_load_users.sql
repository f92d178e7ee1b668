-- every source account transformed into a new users target
SELECT user_id, CASE gender WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE 'unknown' END AS gender,
           partnership, last_login, created, last_updated
FROM shop_users
