-- Each rental's amount spread evenly over the days it was driven.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rental_id
      ORDER BY ingested_at DESC NULLS LAST, total_amount DESC NULLS LAST, rental_end_time DESC NULLS LAST,
               pickup_location DESC NULLS LAST, rental_start_time DESC NULLS LAST) AS rn
    FROM rental_transactions WHERE rental_id IS NOT NULL
  ) WHERE rn = 1
),
t AS (
  SELECT pickup_location, total_amount AS amount, epoch_us(rental_start_time) AS s,
         greatest(coalesce(epoch_us(rental_end_time), epoch_us(rental_start_time)), epoch_us(rental_start_time)) AS e
  FROM cur WHERE rental_start_time IS NOT NULL AND total_amount IS NOT NULL
),
d AS (
  SELECT *, unnest(range(s // 86400000000, greatest(e - 1, s) // 86400000000 + 1)) AS day FROM t
)
SELECT pickup_location, strftime(DATE '1970-01-01' + CAST(day AS INTEGER), '%Y-%m-%d') AS revenue_date, count(*) AS rentals,
       sum(CASE WHEN e > s THEN amount * (least(e, (day + 1) * 86400000000) - greatest(s, day * 86400000000)) / (e - s) ELSE amount END) AS earned_revenue,
       sum(CASE WHEN e > (day + 1) * 86400000000 THEN amount * (e - (day + 1) * 86400000000) / (e - s) ELSE 0 END) AS unearned_revenue
FROM d GROUP BY pickup_location, day
