-- Ad events with a day, the day parsed from the first ten characters.
SELECT seq, advertiser_id, product_id, type, CAST(substr(date, 1, 10) AS DATE) AS date
FROM ads_views WHERE date IS NOT NULL
