-- Rental rows with the whole-second duration.
SELECT *, epoch_us(rental_end_time) // 1000000 - epoch_us(rental_start_time) // 1000000 AS rental_duration_seconds
FROM rental_transactions
