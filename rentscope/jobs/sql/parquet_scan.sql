-- The rental table as stored.
SELECT * FROM rental_transactions
