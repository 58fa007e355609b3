-- First captured event of each listed pair and day.
SELECT DISTINCT seq, advertiser_id, product_id, type, d AS date FROM (
  SELECT *, CAST(substr(date, 1, 10) AS DATE) AS d,
         min(seq) OVER (PARTITION BY advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE)) AS first_seq
  FROM ads_views
  WHERE date IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids))
WHERE seq = first_seq
