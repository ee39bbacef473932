-- Rental hours per normalized vehicle type (vehicle rows counted once).
WITH v AS (SELECT DISTINCT vehicle_id, lower(trim(vehicle_type)) AS vehicle_type FROM vehicles),
tx AS (
  SELECT t.*, v.vehicle_type,
         epoch_us(rental_end_time) // 1000000 - epoch_us(rental_start_time) // 1000000 AS secs
  FROM rental_transactions t LEFT JOIN v ON t.vehicle_id = v.vehicle_id
)
SELECT vehicle_type, sum(secs) / 3600.0 AS total_rental_hours, avg(secs) / 3600.0 AS avg_rental_hours
FROM tx GROUP BY vehicle_type
