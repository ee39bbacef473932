-- Row counts of the inputs and of the four KPI tables.
SELECT 'rental_transactions' AS table_name, count(*) AS row_count FROM rental_transactions
UNION ALL SELECT 'rental_landing', count(*) FROM rental_landing
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'vehicles', count(*) FROM vehicles
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'location_kpis', count(*) FROM (SELECT DISTINCT pickup_location FROM rental_transactions)
UNION ALL SELECT 'daily_kpis', count(DISTINCT CAST(rental_start_time AT TIME ZONE 'UTC' AS DATE)) FROM rental_transactions
UNION ALL SELECT 'user_metrics', count(*) FROM (SELECT DISTINCT user_id FROM rental_transactions)
UNION ALL SELECT 'user_day_kpis', count(*) FROM (
  SELECT DISTINCT user_id, CAST(rental_start_time AT TIME ZONE 'UTC' AS DATE) FROM rental_transactions
  WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL)
