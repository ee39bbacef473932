-- Departures, arrivals and net change per location and UTC day.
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
e AS (
  SELECT pickup_location AS location_id, strftime(rental_start_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS flow_date, 1 AS dep, 0 AS arr
  FROM cur WHERE pickup_location IS NOT NULL AND rental_start_time IS NOT NULL
  UNION ALL
  SELECT dropoff_location, strftime(rental_end_time AT TIME ZONE 'UTC', '%Y-%m-%d'), 0, 1
  FROM cur WHERE dropoff_location IS NOT NULL AND rental_end_time IS NOT NULL
)
SELECT location_id, flow_date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_change
FROM e GROUP BY ALL
