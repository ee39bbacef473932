-- Current rentals more than three population deviations from their location mean.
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
b AS (SELECT * FROM cur WHERE pickup_location IS NOT NULL AND total_amount IS NOT NULL),
s AS (SELECT pickup_location, avg(total_amount) AS mu, stddev_pop(total_amount) AS sd FROM b GROUP BY ALL)
SELECT b.rental_id, b.pickup_location, b.total_amount, (b.total_amount - s.mu) / s.sd AS z_score
FROM b JOIN s ON b.pickup_location = s.pickup_location
WHERE s.sd > 0 AND abs((b.total_amount - s.mu) / s.sd) > 3
