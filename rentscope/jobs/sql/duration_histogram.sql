-- Current rentals per duration band.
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
h AS (SELECT (epoch_us(rental_end_time) - epoch_us(rental_start_time)) / 3600000000.0 AS hours FROM cur)
SELECT CASE WHEN hours IS NULL THEN 'unknown' WHEN hours < 0 THEN 'negative' WHEN hours < 1 THEN '0-1'
            WHEN hours < 4 THEN '1-4' WHEN hours < 12 THEN '4-12' WHEN hours < 24 THEN '12-24'
            WHEN hours < 72 THEN '24-72' WHEN hours < 168 THEN '72-168' ELSE '168+' END AS band,
       count(*) AS rentals
FROM h GROUP BY 1
