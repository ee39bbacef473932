-- Whole-second rental hours per user (NULL included).
SELECT user_id,
       sum(epoch_us(rental_end_time) // 1000000 - epoch_us(rental_start_time) // 1000000) / 3600.0 AS total_rental_hours
FROM rental_transactions GROUP BY user_id
