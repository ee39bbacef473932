-- Valid landed lines converted to the rental schema, with their file columns.
WITH c AS (
  SELECT source_file, line_number, ingested_at,
         rental_id AS r_rental_id, user_id AS r_user_id, vehicle_id AS r_vehicle_id,
         rental_start_time AS r_start, rental_end_time AS r_end, pickup_location AS r_pickup,
         dropoff_location AS r_dropoff, total_amount AS r_amount,
         CASE WHEN trim(rental_id) IN ('', 'NULL', 'null', 'N/A', '-') THEN NULL ELSE trim(rental_id) END AS c_rental_id,
         CASE WHEN trim(user_id) IN ('', 'NULL', 'null', 'N/A', '-') THEN NULL ELSE trim(user_id) END AS c_user_id,
         CASE WHEN trim(vehicle_id) IN ('', 'NULL', 'null', 'N/A', '-') THEN NULL ELSE trim(vehicle_id) END AS c_vehicle_id,
         CASE WHEN trim(rental_start_time) IN ('', 'NULL', 'null', 'N/A', '-') THEN NULL ELSE trim(rental_start_time) END AS c_start,
         CASE WHEN trim(rental_end_time) IN ('', 'NULL', 'null', 'N/A', '-') THEN NULL ELSE trim(rental_end_time) END AS c_end,
         CASE WHEN trim(pickup_location) IN ('', 'NULL', 'null', 'N/A', '-') THEN NULL ELSE trim(pickup_location) END AS c_pickup,
         CASE WHEN trim(dropoff_location) IN ('', 'NULL', 'null', 'N/A', '-') THEN NULL ELSE trim(dropoff_location) END AS c_dropoff,
         CASE WHEN trim(total_amount) IN ('', 'NULL', 'null', 'N/A', '-') THEN NULL ELSE trim(total_amount) END AS c_amount
  FROM rental_landing
),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(c_rental_id, '[0-9]+') THEN try_cast(c_rental_id AS BIGINT) END AS v_rental_id,
    CASE WHEN regexp_full_match(c_user_id, '[0-9]+') THEN try_cast(c_user_id AS BIGINT) END AS v_user_id,
    CASE WHEN regexp_full_match(c_vehicle_id, '[0-9]+') THEN try_cast(c_vehicle_id AS BIGINT) END AS v_vehicle_id,
    CASE WHEN regexp_full_match(c_pickup, '[0-9]+') THEN try_cast(c_pickup AS BIGINT) END AS v_pickup,
    CASE WHEN regexp_full_match(c_dropoff, '[0-9]+') THEN try_cast(c_dropoff AS BIGINT) END AS v_dropoff,
    CASE WHEN regexp_full_match(c_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-8]):[0-5][0-9])?')
              AND try_cast(substr(c_start, 1, 10) AS DATE) IS NOT NULL
         THEN try_cast(CASE WHEN regexp_matches(c_start, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN c_start ELSE c_start || '+00:00' END AS TIMESTAMPTZ) END AS v_start,
    CASE WHEN regexp_full_match(c_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-8]):[0-5][0-9])?')
              AND try_cast(substr(c_end, 1, 10) AS DATE) IS NOT NULL
         THEN try_cast(CASE WHEN regexp_matches(c_end, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN c_end ELSE c_end || '+00:00' END AS TIMESTAMPTZ) END AS v_end,
    CASE WHEN regexp_full_match(c_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(c_amount AS DOUBLE))
         THEN try_cast(c_amount AS DOUBLE) END AS v_amount
  FROM c
),
q AS (
  SELECT *,
    CASE
      WHEN c_rental_id IS NULL OR v_rental_id IS NULL THEN 'rental_id'
      WHEN c_user_id IS NOT NULL AND v_user_id IS NULL THEN 'user_id'
      WHEN c_vehicle_id IS NOT NULL AND v_vehicle_id IS NULL THEN 'vehicle_id'
      WHEN c_start IS NULL OR v_start IS NULL THEN 'rental_start_time'
      WHEN c_end IS NOT NULL AND v_end IS NULL THEN 'rental_end_time'
      WHEN c_pickup IS NOT NULL AND v_pickup IS NULL THEN 'pickup_location'
      WHEN c_dropoff IS NOT NULL AND v_dropoff IS NULL THEN 'dropoff_location'
      WHEN c_amount IS NOT NULL AND v_amount IS NULL THEN 'total_amount'
    END AS bad_column
  FROM p
)
SELECT v_rental_id AS rental_id, v_user_id AS user_id, v_vehicle_id AS vehicle_id, v_start AS rental_start_time,
       v_end AS rental_end_time, v_pickup AS pickup_location, v_dropoff AS dropoff_location, v_amount AS total_amount,
       ingested_at, source_file, line_number
FROM q WHERE bad_column IS NULL
