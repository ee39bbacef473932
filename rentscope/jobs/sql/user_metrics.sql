-- Per user (NULL included): spend and mean whole-second duration.
SELECT user_id,
       sum(total_amount) AS total_spent,
       avg(epoch_us(rental_end_time) // 1000000 - epoch_us(rental_start_time) // 1000000) AS avg_rental_duration
FROM rental_transactions
GROUP BY user_id
