-- Location revenue, transactions and largest amount with branch name, city and region.
WITH k AS (
  SELECT pickup_location, sum(total_amount) AS total_revenue,
         CASE WHEN pickup_location IS NOT NULL THEN count(rental_id) END AS total_transactions,
         CASE WHEN pickup_location IS NOT NULL THEN max(total_amount) END AS max_transaction
  FROM rental_transactions GROUP BY pickup_location
)
SELECT k.pickup_location, l.location_name, l.city, l.region, k.total_revenue, k.total_transactions, k.max_transaction
FROM k LEFT JOIN locations l ON k.pickup_location = l.location_id
