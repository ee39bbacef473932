-- Per UTC day, the most rentals open at one instant (checked at every start within the day).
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
seg AS (
  SELECT vehicle_id, d, greatest(s, d * 86400000000) AS ss, least(e, (d + 1) * 86400000000) AS se
  FROM (
    SELECT vehicle_id, s, e, unnest(generate_series(s // 86400000000, (e - 1) // 86400000000)) AS d
    FROM (
      SELECT vehicle_id, epoch_us(rental_start_time) AS s, epoch_us(rental_end_time) AS e FROM cur
      WHERE rental_start_time IS NOT NULL AND rental_end_time IS NOT NULL AND rental_end_time > rental_start_time
    )
  )
),
pts AS (SELECT DISTINCT d, ss AS t FROM seg)
SELECT CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS VARCHAR) AS rental_date, max(n) AS peak_open
FROM (
  SELECT p.d, p.t, count(*) AS n FROM pts p JOIN seg s ON s.d = p.d AND s.ss <= p.t AND p.t < s.se GROUP BY p.d, p.t
)
GROUP BY d
