-- Join form: user-day counts, whole-day revenue, all-time user figures.
WITH tx AS (
  SELECT *, strftime(rental_start_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS rental_date,
         epoch_us(rental_end_time) // 1000000 - epoch_us(rental_start_time) // 1000000 AS secs
  FROM rental_transactions
),
ud AS (SELECT user_id, rental_date, count(rental_id) AS total_transactions FROM tx GROUP BY ALL),
d AS (SELECT rental_date, sum(total_amount) AS total_revenue FROM tx GROUP BY ALL),
u AS (
  SELECT user_id, max(total_amount) AS max_transaction_amount, min(total_amount) AS min_transaction_amount,
         avg(total_amount) AS avg_transactions_amount, sum(total_amount) AS total_spent,
         avg(secs) AS avg_rental_duration
  FROM tx GROUP BY ALL
)
SELECT ud.user_id, ud.rental_date, ud.total_transactions, d.total_revenue,
       u.max_transaction_amount, u.min_transaction_amount, u.avg_transactions_amount,
       u.total_spent, u.avg_rental_duration
FROM ud JOIN d ON ud.rental_date = d.rental_date JOIN u ON ud.user_id = u.user_id
