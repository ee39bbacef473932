-- Listed vehicles with no rental start in the last 30 days of data.
WITH t AS (SELECT max(rental_start_time) AS t FROM rental_transactions),
per AS (
  SELECT vehicle_id,
         count(*) FILTER (WHERE rental_start_time >= (SELECT t FROM t) - INTERVAL 30 DAY AND rental_start_time <= (SELECT t FROM t)) AS recent,
         max(rental_start_time) FILTER (WHERE rental_start_time < (SELECT t FROM t) - INTERVAL 30 DAY) AS last_rental_start
  FROM rental_transactions WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
)
SELECT v.vehicle_id, per.last_rental_start
FROM (SELECT DISTINCT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL) v
LEFT JOIN per ON v.vehicle_id = per.vehicle_id
WHERE coalesce(per.recent, 0) = 0
