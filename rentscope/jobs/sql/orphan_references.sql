-- Rental rows and distinct values whose reference is missing from its dimension.
SELECT 'user_id' AS column_name, count(*) AS orphan_rows, count(DISTINCT user_id) AS orphan_keys
FROM rental_transactions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'vehicle_id', count(*), count(DISTINCT vehicle_id)
FROM rental_transactions WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
UNION ALL
SELECT 'pickup_location', count(*), count(DISTINCT pickup_location)
FROM rental_transactions WHERE pickup_location IS NOT NULL AND pickup_location NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'dropoff_location', count(*), count(DISTINCT dropoff_location)
FROM rental_transactions WHERE dropoff_location IS NOT NULL AND dropoff_location NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
