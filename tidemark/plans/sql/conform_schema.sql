-- the source accounts, unchanged, in the declared schema
SELECT user_id, gender, partnership, last_login, created, last_updated FROM shop_users
