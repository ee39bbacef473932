-- Five users (NULL included) with the largest spend.
SELECT user_id,
       sum(total_amount) AS total_spent,
       avg(epoch_us(rental_end_time) // 1000000 - epoch_us(rental_start_time) // 1000000) AS avg_rental_duration
FROM rental_transactions
GROUP BY user_id
ORDER BY total_spent DESC NULLS LAST, user_id ASC NULLS LAST
LIMIT 5
