-- Rental rows identical in all nine columns occurring more than once.
SELECT rental_id, user_id, vehicle_id, rental_start_time, rental_end_time, pickup_location, dropoff_location,
       total_amount, ingested_at, count(*) AS copies
FROM rental_transactions
GROUP BY ALL
HAVING count(*) > 1
