-- Ad events of 2024-05-15 whose advertiser is listed exactly, any type.
SELECT seq, advertiser_id, product_id, type, CAST(substr(date, 1, 10) AS DATE) AS date
FROM ads_views
WHERE CAST(substr(date, 1, 10) AS DATE) = DATE '2024-05-15'
  AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
