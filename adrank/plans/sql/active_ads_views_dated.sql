-- Every listed ad event with a day, the day parsed.
SELECT seq, advertiser_id, product_id, type, CAST(substr(date, 1, 10) AS DATE) AS date
FROM ads_views
WHERE date IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
