-- NULL count per rental column with the table's row count.
SELECT column_name, null_count, (SELECT count(*) FROM rental_transactions) AS row_count FROM (
  SELECT 'rental_id' AS column_name, count(*) FILTER (WHERE rental_id IS NULL) AS null_count FROM rental_transactions
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM rental_transactions
  UNION ALL SELECT 'vehicle_id', count(*) FILTER (WHERE vehicle_id IS NULL) FROM rental_transactions
  UNION ALL SELECT 'rental_start_time', count(*) FILTER (WHERE rental_start_time IS NULL) FROM rental_transactions
  UNION ALL SELECT 'rental_end_time', count(*) FILTER (WHERE rental_end_time IS NULL) FROM rental_transactions
  UNION ALL SELECT 'pickup_location', count(*) FILTER (WHERE pickup_location IS NULL) FROM rental_transactions
  UNION ALL SELECT 'dropoff_location', count(*) FILTER (WHERE dropoff_location IS NULL) FROM rental_transactions
  UNION ALL SELECT 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM rental_transactions
  UNION ALL SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM rental_transactions
)
