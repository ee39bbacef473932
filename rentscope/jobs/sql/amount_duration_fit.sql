-- Per vehicle type, least-squares line of amount on rental hours.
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
v AS (SELECT vehicle_id, max(lower(trim(vehicle_type))) AS vehicle_type FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id),
x AS (
  SELECT v.vehicle_type, c.total_amount AS y, (epoch_us(c.rental_end_time) - epoch_us(c.rental_start_time)) / 3600000000.0 AS h
  FROM cur c LEFT JOIN v ON c.vehicle_id = v.vehicle_id
  WHERE c.total_amount IS NOT NULL AND c.rental_start_time IS NOT NULL AND c.rental_end_time IS NOT NULL
    AND c.rental_end_time > c.rental_start_time
)
SELECT vehicle_type, regr_intercept(y, h) AS intercept, regr_slope(y, h) AS slope, regr_r2(y, h) AS r2, count(*) AS n_rows
FROM x GROUP BY vehicle_type HAVING min(h) < max(h)
