-- Top three spenders per pickup location.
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
s AS (
  SELECT pickup_location, user_id, sum(total_amount) AS spent FROM cur
  WHERE pickup_location IS NOT NULL AND user_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL
)
SELECT pickup_location, CAST(rn AS INTEGER) AS spend_rank, user_id, spent FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_location ORDER BY spent DESC, user_id ASC) AS rn FROM s
) WHERE rn <= 3
