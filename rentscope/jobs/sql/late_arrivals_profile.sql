-- Rows per delay band between return and export, with shares.
WITH d AS (
  SELECT (epoch_us(ingested_at) - epoch_us(rental_end_time)) / 3600000000.0 AS h
  FROM rental_transactions WHERE rental_end_time IS NOT NULL
), b AS (
  SELECT CASE WHEN h < 0 THEN 'before_end' WHEN h < 6 THEN '0-6h' WHEN h < 24 THEN '6h-1d'
              WHEN h < 72 THEN '1d-3d' WHEN h < 336 THEN '3d-14d' ELSE '14d+' END AS band,
         count(*) AS row_count
  FROM d GROUP BY 1
)
SELECT band, row_count, row_count / (SELECT count(*) FROM d) AS share FROM b
