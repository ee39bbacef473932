-- Monthly revenue per vehicle type column; NULL, unknown and other types in 'other'.
WITH v AS (SELECT vehicle_id, max(lower(trim(vehicle_type))) AS vehicle_type FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id),
x AS (
  SELECT strftime(r.rental_start_time AT TIME ZONE 'UTC', '%Y-%m') AS m,
         CASE WHEN v.vehicle_type IN ('economy','compact','sedan','suv','van','luxury','electric') THEN v.vehicle_type ELSE 'other' END AS b,
         r.total_amount AS a
  FROM rental_transactions r LEFT JOIN v ON r.vehicle_id = v.vehicle_id
  WHERE r.rental_start_time IS NOT NULL
)
SELECT m AS rental_month,
       coalesce(sum(a) FILTER (WHERE b = 'economy'), 0) AS economy,
       coalesce(sum(a) FILTER (WHERE b = 'compact'), 0) AS compact,
       coalesce(sum(a) FILTER (WHERE b = 'sedan'), 0) AS sedan,
       coalesce(sum(a) FILTER (WHERE b = 'suv'), 0) AS suv,
       coalesce(sum(a) FILTER (WHERE b = 'van'), 0) AS van,
       coalesce(sum(a) FILTER (WHERE b = 'luxury'), 0) AS luxury,
       coalesce(sum(a) FILTER (WHERE b = 'electric'), 0) AS electric,
       coalesce(sum(a) FILTER (WHERE b = 'other'), 0) AS other
FROM x GROUP BY m
