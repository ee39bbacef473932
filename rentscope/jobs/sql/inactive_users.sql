-- Active latest profiles with no rental row at all.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM users) WHERE rn = 1
)
SELECT user_id, lower(trim(email)) AS email, created_at FROM l
WHERE is_active AND user_id NOT IN (SELECT user_id FROM rental_transactions WHERE user_id IS NOT NULL)
