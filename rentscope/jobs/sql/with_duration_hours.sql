-- Rental rows with the whole-second duration in hours.
SELECT *, (epoch_us(rental_end_time) // 1000000 - epoch_us(rental_start_time) // 1000000) / 3600.0 AS rental_duration_hours
FROM rental_transactions
