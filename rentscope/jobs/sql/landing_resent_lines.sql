-- Landed lines whose eight text fields arrived more than once.
SELECT rental_id AS rental_id_text,
       arg_min(source_file, (ingested_at, source_file, line_number)) AS first_source_file,
       arg_min(line_number, (ingested_at, source_file, line_number)) AS first_line_number,
       count(*) - 1 AS times_resent,
       count(DISTINCT source_file) AS files
FROM rental_landing
GROUP BY rental_id, user_id, vehicle_id, rental_start_time, rental_end_time, pickup_location, dropoff_location, total_amount
HAVING count(*) > 1
