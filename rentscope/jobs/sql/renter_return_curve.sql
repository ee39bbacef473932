-- Renters still away after so many days since a trip, by the product-limit estimate.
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
b AS (
  SELECT * FROM cur WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL AND rental_end_time IS NOT NULL
    AND rental_end_time >= rental_start_time
),
o AS (
  SELECT *, max(rental_end_time) OVER (PARTITION BY user_id ORDER BY rental_start_time, rental_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM b
),
f AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR rental_start_time >= prev_end + INTERVAL 48 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY rental_start_time, rental_id ROWS UNBOUNDED PRECEDING) AS trip
  FROM o
),
trips AS (SELECT user_id, min(rental_start_time) AS trip_start, max(rental_end_time) AS trip_end FROM f GROUP BY user_id, trip),
w AS (
  SELECT trip_end, lead(trip_start) OVER (PARTITION BY user_id ORDER BY trip_start) AS back,
         (SELECT max(rental_start_time) FROM b) AS latest
  FROM trips
),
n AS (
  SELECT (epoch_us(coalesce(back, latest)) - epoch_us(trip_end)) // 86400000000 AS days_away, count(*) AS trips, count(back) AS returned
  FROM w WHERE back IS NOT NULL OR trip_end <= latest GROUP BY 1
),
r AS (SELECT days_away, returned, sum(trips) OVER (ORDER BY days_away DESC) AS at_risk FROM n)
SELECT days_away, CAST(at_risk AS BIGINT) AS at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days_away ROWS UNBOUNDED PRECEDING) AS share_still_away
FROM r WHERE returned > 0
