-- Union of each vehicle's rental intervals within each UTC day, as seconds and share of the day.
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
  SELECT vehicle_id, rental_id, d, greatest(s, d * 86400000000) AS ss, least(e, (d + 1) * 86400000000) AS se
  FROM (
    SELECT vehicle_id, rental_id, s, e, unnest(generate_series(s // 86400000000, (e - 1) // 86400000000)) AS d
    FROM (
      SELECT vehicle_id, rental_id, epoch_us(rental_start_time) AS s, epoch_us(rental_end_time) AS e FROM cur
      WHERE rental_start_time IS NOT NULL AND rental_end_time IS NOT NULL AND rental_end_time > rental_start_time
    )
  )
),
o AS (
  SELECT *, max(se) OVER (PARTITION BY vehicle_id, d ORDER BY ss, se, rental_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM seg WHERE vehicle_id IS NOT NULL
),
isl AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR ss > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicle_id, d ORDER BY ss, se, rental_id ROWS UNBOUNDED PRECEDING) AS island
  FROM o
),
u AS (SELECT vehicle_id, d, island, max(se) - min(ss) AS len FROM isl GROUP BY ALL)
SELECT vehicle_id, CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS VARCHAR) AS usage_date,
       sum(len) / 1000000.0 AS rented_seconds, sum(len) / 1000000.0 / 86400.0 AS utilization
FROM u GROUP BY vehicle_id, d HAVING sum(len) > 0
