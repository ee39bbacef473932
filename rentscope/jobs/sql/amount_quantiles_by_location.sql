-- Exact interpolated median and 90th percentile per location.
SELECT pickup_location, count(total_amount) AS n_amounts,
       quantile_cont(total_amount, 0.5) AS median_amount, quantile_cont(total_amount, 0.9) AS p90_amount
FROM rental_transactions
WHERE pickup_location IS NOT NULL AND total_amount IS NOT NULL
GROUP BY pickup_location
