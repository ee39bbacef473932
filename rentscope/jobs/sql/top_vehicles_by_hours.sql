-- Ten vehicles with the most rented hours.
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
SELECT vehicle_id, sum((epoch_us(rental_end_time) - epoch_us(rental_start_time)) / 3600000000.0) AS total_hours,
       count(*) AS rentals
FROM cur
WHERE vehicle_id IS NOT NULL AND rental_start_time IS NOT NULL AND rental_end_time IS NOT NULL
  AND rental_end_time >= rental_start_time
GROUP BY vehicle_id
ORDER BY total_hours DESC, vehicle_id ASC
LIMIT 10
