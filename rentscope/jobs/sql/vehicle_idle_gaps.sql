-- Idle hours between the return of a vehicle's previous rental and the next pickup.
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
SELECT vehicle_id, rental_id,
       lag(rental_id) OVER w AS previous_rental_id,
       (epoch_us(rental_start_time) - epoch_us(lag(rental_end_time) OVER w)) / 3600000000.0 AS idle_hours
FROM cur
WHERE vehicle_id IS NOT NULL AND rental_start_time IS NOT NULL AND rental_end_time IS NOT NULL
WINDOW w AS (PARTITION BY vehicle_id ORDER BY rental_start_time, rental_id)
