-- Location revenue, share of all revenue and rank with ties sharing.
WITH r AS (
  SELECT pickup_location, coalesce(sum(total_amount), 0) AS revenue FROM rental_transactions
  WHERE pickup_location IS NOT NULL GROUP BY pickup_location
)
SELECT pickup_location, revenue, revenue / (SELECT sum(total_amount) FROM rental_transactions) AS share,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM r
