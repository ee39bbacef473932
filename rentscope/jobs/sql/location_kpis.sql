-- Per pickup location KPIs; the NULL-location row keeps only total_revenue.
WITH agg AS (
  SELECT pickup_location,
         sum(total_amount) AS total_revenue,
         count(rental_id) AS total_transactions,
         avg(total_amount) AS avg_transaction,
         max(total_amount) AS max_transaction,
         min(total_amount) AS min_transaction,
         count(DISTINCT vehicle_id) AS unique_vehicles,
         sum(epoch_us(rental_end_time) // 1000000 - epoch_us(rental_start_time) // 1000000) / 3600.0 AS hours
  FROM rental_transactions
  GROUP BY pickup_location
)
SELECT pickup_location,
       total_revenue,
       CASE WHEN pickup_location IS NOT NULL THEN total_transactions END AS total_transactions,
       CASE WHEN pickup_location IS NOT NULL THEN avg_transaction END AS avg_transaction,
       CASE WHEN pickup_location IS NOT NULL THEN max_transaction END AS max_transaction,
       CASE WHEN pickup_location IS NOT NULL THEN min_transaction END AS min_transaction,
       CASE WHEN pickup_location IS NOT NULL THEN unique_vehicles END AS unique_vehicles,
       CASE WHEN pickup_location IS NOT NULL THEN total_revenue END AS total_revenue_by_location,
       CASE WHEN pickup_location IS NOT NULL THEN CAST(hours AS DOUBLE) END AS total_rental_duration_by_location
FROM agg
