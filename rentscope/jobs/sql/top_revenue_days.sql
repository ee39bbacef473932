-- Five start days with the highest revenue.
SELECT strftime(rental_start_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS rental_date,
       sum(total_amount) AS total_revenue
FROM rental_transactions
WHERE rental_start_time IS NOT NULL
GROUP BY 1
ORDER BY total_revenue DESC NULLS LAST, rental_date ASC NULLS LAST
LIMIT 5
