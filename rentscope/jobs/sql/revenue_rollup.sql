-- Revenue per (location, UTC month), per location and overall.
SELECT pickup_location, rental_month,
       CAST(grouping(pickup_location) + grouping(rental_month) AS INTEGER) AS grouping_level,
       sum(total_amount) AS total_revenue, count(rental_id) AS total_transactions
FROM (
  SELECT *, strftime(rental_start_time AT TIME ZONE 'UTC', '%Y-%m') AS rental_month
  FROM rental_transactions WHERE rental_start_time IS NOT NULL
)
GROUP BY ROLLUP (pickup_location, rental_month)
