-- Distinct days and users among (user, UTC start day) pairs with both present.
SELECT count(DISTINCT rental_date) AS distinct_rental_dates, count(DISTINCT user_id) AS distinct_user_ids
FROM (
  SELECT DISTINCT user_id, strftime(rental_start_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS rental_date
  FROM rental_transactions
  WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL
)
