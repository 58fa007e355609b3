-- Product views with a day, the day parsed from the first ten characters.
SELECT seq, advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE) AS date
FROM product_views WHERE date IS NOT NULL
