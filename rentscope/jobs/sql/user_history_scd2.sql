-- Type-2 history of user profiles.
WITH v AS (SELECT DISTINCT user_id, updated_at, email, phone_number, address, is_active FROM users)
SELECT user_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) IS NULL AS is_current,
       lower(trim(email)) AS email, phone_number, address, is_active
FROM v
