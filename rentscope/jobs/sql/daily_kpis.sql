-- Per UTC start day, with the extremes over every row (NULL-start rows included).
SELECT strftime(rental_start_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS rental_date,
       count(rental_id) AS total_transactions,
       sum(total_amount) AS total_revenue,
       (SELECT max(total_amount) FROM rental_transactions) AS max_transaction_amount,
       (SELECT min(total_amount) FROM rental_transactions) AS min_transaction_amount
FROM rental_transactions
WHERE rental_start_time IS NOT NULL
GROUP BY 1
