-- Daily revenue, running total and change from the previous day present.
WITH d AS (
  SELECT strftime(rental_start_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS rental_date,
         coalesce(sum(total_amount), 0) AS daily_revenue
  FROM rental_transactions WHERE rental_start_time IS NOT NULL GROUP BY 1
)
SELECT rental_date, daily_revenue,
       sum(daily_revenue) OVER (ORDER BY rental_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
       daily_revenue - lag(daily_revenue) OVER (ORDER BY rental_date) AS change_from_previous
FROM d
