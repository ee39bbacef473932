-- One row per vehicle with a trimmed, lower-cased type.
SELECT DISTINCT vehicle_id, lower(trim(vehicle_type)) AS vehicle_type, brand, model, model_year, license_plate,
       fuel_type, seats, daily_rate, home_location, status, acquired_on
FROM vehicles
