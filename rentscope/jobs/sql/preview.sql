-- First ten rental rows in a fixed order.
SELECT * FROM rental_transactions
ORDER BY rental_id ASC NULLS LAST, ingested_at ASC NULLS LAST, total_amount ASC NULLS LAST
LIMIT 10
