-- Share of equally active renters who stayed away in the 60 days before the scored 60.
WITH p AS (
  SELECT max(rental_start_time) AS t, max(rental_start_time) - INTERVAL 1440 HOUR AS c, max(rental_start_time) - INTERVAL 2880 HOUR AS b
  FROM rental_transactions
),
r AS (SELECT * FROM rental_transactions, p WHERE user_id IS NOT NULL),
past AS (
  SELECT user_id, floor(2 * log2(1 + count(DISTINCT rental_id) FILTER (rental_start_time >= b - INTERVAL 4320 HOUR AND rental_start_time < b))) AS band
  FROM r WHERE ingested_at < b GROUP BY user_id
),
bands AS (
  SELECT band, count(*) AS renters,
         count(*) FILTER (user_id NOT IN (SELECT user_id FROM r WHERE ingested_at < c AND rental_start_time BETWEEN b AND c)) AS away
  FROM past GROUP BY band
),
average AS (SELECT coalesce((sum(away) + 1) / (sum(renters) + 2), 0.5) AS share FROM bands),
now AS (
  SELECT user_id, floor(2 * log2(1 + count(DISTINCT rental_id) FILTER (rental_start_time >= c - INTERVAL 4320 HOUR AND rental_start_time < c))) AS band
  FROM r WHERE ingested_at < c GROUP BY user_id
)
SELECT user_id, (coalesce(away, 0) + 10 * share) / (coalesce(renters, 0) + 10) AS churn_probability,
       user_id NOT IN (SELECT user_id FROM r WHERE rental_start_time BETWEEN c AND t) AS churned
FROM now LEFT JOIN bands USING (band) CROSS JOIN average
