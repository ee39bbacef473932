-- Current rentals with vehicle, branches and the profile in force at pick-up.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rental_id
      ORDER BY ingested_at DESC NULLS LAST, total_amount DESC NULLS LAST, rental_end_time DESC NULLS LAST,
               user_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, rental_start_time DESC NULLS LAST,
               pickup_location DESC NULLS LAST, dropoff_location DESC NULLS LAST) AS rn
    FROM rental_transactions WHERE rental_id IS NOT NULL
  ) WHERE rn = 1
),
v AS (SELECT DISTINCT vehicle_id, lower(trim(vehicle_type)) AS vehicle_type, daily_rate FROM vehicles),
l AS (SELECT DISTINCT location_id, city, region FROM locations),
u AS (SELECT DISTINCT user_id, updated_at, is_active, driver_license_expiry FROM users WHERE updated_at IS NOT NULL)
SELECT cur.rental_id, cur.user_id, cur.vehicle_id, cur.rental_start_time, cur.rental_end_time, cur.pickup_location,
       cur.dropoff_location, cur.total_amount, v.vehicle_type, v.daily_rate, p.city AS pickup_city, p.region AS pickup_region,
       d.city AS dropoff_city, d.region AS dropoff_region, u.is_active AS user_is_active, u.driver_license_expiry AS license_expiry
FROM cur
LEFT JOIN v ON cur.vehicle_id = v.vehicle_id
LEFT JOIN l p ON cur.pickup_location = p.location_id
LEFT JOIN l d ON cur.dropoff_location = d.location_id
ASOF LEFT JOIN u ON cur.user_id = u.user_id AND cur.rental_start_time >= u.updated_at
