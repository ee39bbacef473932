-- Every start month's revenue, picked anew from all rows exported by the end of each month.
WITH r AS (SELECT *, strftime(ingested_at, '%Y-%m') AS exported FROM rental_transactions),
m AS (SELECT DISTINCT exported AS as_of_month FROM r),
picked AS (
  SELECT m.as_of_month, r.*, row_number() OVER (
    PARTITION BY m.as_of_month, rental_id
    ORDER BY ingested_at DESC, total_amount DESC NULLS LAST, rental_end_time DESC NULLS LAST,
             rental_start_time DESC NULLS LAST) AS rn
  FROM m JOIN r ON r.exported <= m.as_of_month
  WHERE rental_id IS NOT NULL
),
s AS (
  SELECT strftime(rental_start_time, '%Y-%m') AS start_month, as_of_month, count(*) AS rentals, sum(total_amount) AS revenue
  FROM picked WHERE rn = 1 AND rental_start_time IS NOT NULL
  GROUP BY ALL
)
SELECT *, round(coalesce(revenue, 0) - lag(coalesce(revenue, 0)) OVER (PARTITION BY start_month ORDER BY as_of_month), 2) AS revenue_change
FROM s
