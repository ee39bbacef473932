-- Rental rows; typed timestamps pass through unchanged.
SELECT * FROM rental_transactions
