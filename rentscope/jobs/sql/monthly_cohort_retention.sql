-- Users by month of first rental and how many rent in each later month.
WITH cur AS (
  SELECT rental_id, user_id, vehicle_id, rental_start_time, rental_end_time, pickup_location, dropoff_location, total_amount, ingested_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rental_id
      ORDER BY ingested_at DESC NULLS LAST, total_amount DESC NULLS LAST, rental_end_time DESC NULLS LAST,
               user_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, rental_start_time DESC NULLS LAST,
               pickup_location DESC NULLS LAST, dropoff_location DESC NULLS LAST) AS rn
    FROM rental_transactions WHERE rental_id IS NOT NULL
  ) WHERE rn = 1
),
um AS (
  SELECT DISTINCT user_id,
         year(rental_start_time AT TIME ZONE 'UTC') * 12 + month(rental_start_time AT TIME ZONE 'UTC') - 1 AS m
  FROM cur WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL
),
c AS (SELECT user_id, min(m) AS cohort FROM um GROUP BY user_id),
sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT printf('%04d-%02d', c.cohort // 12, c.cohort % 12 + 1) AS cohort_month,
       CAST(um.m - c.cohort AS INTEGER) AS months_after, count(*) AS active_users, any_value(sz.cohort_size) AS cohort_size
FROM um JOIN c ON um.user_id = c.user_id JOIN sz ON sz.cohort = c.cohort
GROUP BY c.cohort, um.m - c.cohort
