-- Pairs of current rentals of one vehicle whose [start, end) intervals share time.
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
i AS (
  SELECT rental_id, vehicle_id, epoch_us(rental_start_time) AS s, epoch_us(rental_end_time) AS e FROM cur
  WHERE vehicle_id IS NOT NULL AND rental_start_time IS NOT NULL AND rental_end_time IS NOT NULL
    AND rental_end_time > rental_start_time
)
SELECT a.vehicle_id, a.rental_id AS rental_id_a, b.rental_id AS rental_id_b,
       (least(a.e, b.e) - greatest(a.s, b.s)) / 1000000.0 AS overlap_seconds
FROM i a JOIN i b ON a.vehicle_id = b.vehicle_id AND a.rental_id < b.rental_id AND a.s < b.e AND b.s < a.e
