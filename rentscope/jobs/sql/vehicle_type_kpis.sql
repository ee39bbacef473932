-- Rentals, revenue, mean amount and distinct vehicles per normalized type.
WITH v AS (SELECT DISTINCT vehicle_id, lower(trim(vehicle_type)) AS vehicle_type FROM vehicles)
SELECT v.vehicle_type, count(t.rental_id) AS total_transactions, sum(t.total_amount) AS total_revenue,
       avg(t.total_amount) AS avg_transaction, count(DISTINCT t.vehicle_id) AS unique_vehicles
FROM rental_transactions t LEFT JOIN v ON t.vehicle_id = v.vehicle_id
GROUP BY v.vehicle_type
