-- Rentals per user and normalized vehicle type, with the user's share.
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
v AS (SELECT vehicle_id, max(lower(trim(vehicle_type))) AS vehicle_type FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id),
m AS (
  SELECT c.user_id, v.vehicle_type, count(*) AS rentals FROM cur c LEFT JOIN v ON c.vehicle_id = v.vehicle_id
  WHERE c.user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, vehicle_type, rentals, rentals / sum(rentals) OVER (PARTITION BY user_id) AS share FROM m
