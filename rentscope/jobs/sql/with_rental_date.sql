-- Rental rows with their UTC start day.
SELECT *, strftime(rental_start_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS rental_date FROM rental_transactions
