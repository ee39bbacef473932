-- Per user: rentals, spend, first and last start and whole days between them.
WITH cur AS (
  SELECT rental_id, user_id, vehicle_id, rental_start_time, rental_end_time, pickup_location, dropoff_location, total_amount, ingested_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rental_id
      ORDER BY ingested_at DESC NULLS LAST, total_amount DESC NULLS LAST, rental_end_time DESC NULLS LAST,
               user_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, rental_start_time DESC NULLS LAST,
               pickup_location DESC NULLS LAST, dropoff_location DESC NULLS LAST) AS rn
    FROM rental_transactions WHERE rental_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT user_id, count(*) AS rentals, sum(total_amount) AS total_spent,
       min(rental_start_time) AS first_rental, max(rental_start_time) AS last_rental,
       CAST(date_diff('day', CAST(min(rental_start_time) AT TIME ZONE 'UTC' AS DATE),
                      CAST(max(rental_start_time) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS active_days
FROM cur WHERE user_id IS NOT NULL GROUP BY user_id
