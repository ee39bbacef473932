-- Trips: a rental opens a new trip 48 hours or more after the latest earlier return.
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
),
b AS (
  SELECT * FROM cur WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL AND rental_end_time IS NOT NULL
    AND rental_end_time >= rental_start_time
),
o AS (
  SELECT *, max(rental_end_time) OVER (PARTITION BY user_id ORDER BY rental_start_time, rental_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM b
),
f AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR rental_start_time >= prev_end + INTERVAL 48 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY rental_start_time, rental_id ROWS UNBOUNDED PRECEDING) AS trip
  FROM o
)
SELECT user_id, min(rental_start_time) AS trip_start, max(rental_end_time) AS trip_end, count(*) AS rentals,
       sum(total_amount) AS total_spent
FROM f GROUP BY user_id, trip
