-- Per location and day, revenue of that day and the six calendar days before.
WITH d AS (
  SELECT pickup_location, CAST(rental_start_time AT TIME ZONE 'UTC' AS DATE) AS dt, sum(total_amount) AS rev
  FROM rental_transactions WHERE pickup_location IS NOT NULL AND rental_start_time IS NOT NULL GROUP BY ALL
)
SELECT pickup_location, CAST(dt AS VARCHAR) AS rental_date,
       sum(rev) OVER (PARTITION BY pickup_location ORDER BY dt RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS revenue_7d
FROM d
