-- Transactions and spend per user (NULL included).
SELECT user_id, count(rental_id) AS total_transactions, sum(total_amount) AS total_spent
FROM rental_transactions GROUP BY user_id
