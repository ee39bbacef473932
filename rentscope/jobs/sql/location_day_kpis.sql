-- Transactions and revenue per pickup location and UTC start day.
SELECT pickup_location, strftime(rental_start_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS rental_date,
       count(rental_id) AS total_transactions, sum(total_amount) AS total_revenue
FROM rental_transactions
WHERE pickup_location IS NOT NULL AND rental_start_time IS NOT NULL
GROUP BY ALL
