-- Amount charged against the daily rate times the started days.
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
v AS (SELECT vehicle_id, max(daily_rate) AS daily_rate FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id),
x AS (
  SELECT rental_id, cur.vehicle_id, total_amount, daily_rate,
         CASE WHEN rental_end_time > rental_start_time
              THEN (epoch_us(rental_end_time) - epoch_us(rental_start_time) + 86399999999) // 86400000000 END AS rented_days
  FROM cur LEFT JOIN v ON cur.vehicle_id = v.vehicle_id
),
y AS (SELECT *, rented_days * daily_rate AS expected_amount, round(total_amount - rented_days * daily_rate, 2) AS difference FROM x)
SELECT rental_id, vehicle_id, total_amount, rented_days, expected_amount, difference,
       CASE WHEN difference < 0 THEN 'under' WHEN difference > 0 THEN 'over' WHEN difference = 0 THEN 'equal' END AS charge_flag
FROM y
