-- Every ad event with its day parsed (null when the date is null).
SELECT seq, advertiser_id, product_id, type, CAST(substr(date, 1, 10) AS DATE) AS date
FROM ads_views
