-- Mean of all non-NULL amounts.
SELECT avg(total_amount) AS avg_transaction_value FROM rental_transactions
