-- Vehicles standing at each location at every midnight, from each vehicle's latest event before it.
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
c AS (SELECT * FROM cur WHERE vehicle_id IS NOT NULL AND rental_start_time IS NOT NULL),
e AS (
  SELECT vehicle_id, happened, place, back_at FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, happened ORDER BY rental_id DESC NULLS LAST) AS rn FROM (
      SELECT vehicle_id, counted_at AS happened, NULL AS rental_id, location_id AS place, NULL AS back_at FROM fleet_snapshot
      UNION ALL
      SELECT vehicle_id, rental_start_time, rental_id, dropoff_location, coalesce(rental_end_time, 'infinity'::TIMESTAMPTZ) FROM c
    )
  ) WHERE rn = 1
),
days AS (
  SELECT unnest(generate_series((SELECT min(counted_at)::DATE FROM fleet_snapshot),
                                (SELECT max(rental_start_time)::DATE FROM c), INTERVAL 1 DAY))::DATE AS day
),
m AS (
  SELECT day, vehicle_id, (day + INTERVAL 1 DAY)::TIMESTAMPTZ AS midnight
  FROM days CROSS JOIN (SELECT DISTINCT vehicle_id FROM e)
),
standing AS (
  SELECT m.day, e.place FROM m ASOF JOIN e ON m.vehicle_id = e.vehicle_id AND m.midnight > e.happened
  WHERE e.back_at IS NULL OR e.back_at < m.midnight
)
SELECT l.location_id, strftime(days.day, '%Y-%m-%d') AS stock_date, count(s.place) AS vehicles_standing
FROM (SELECT DISTINCT location_id FROM locations WHERE location_id IS NOT NULL) l CROSS JOIN days
LEFT JOIN standing s ON s.place = l.location_id AND s.day = days.day
GROUP BY l.location_id, days.day
