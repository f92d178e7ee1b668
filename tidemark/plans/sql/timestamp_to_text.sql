-- account times as text, '' when NULL
SELECT user_id,
       coalesce(strftime(last_login, '%Y-%m-%d %H:%M:%S'), '') AS last_login,
       coalesce(strftime(created, '%Y-%m-%d %H:%M:%S'), '') AS created,
       coalesce(strftime(last_updated, '%Y-%m-%d %H:%M:%S'), '') AS last_updated
FROM shop_users
