-- Views per advertiser, product and day over every row, sorted, nulls last.
SELECT advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE) AS date, CAST(count(*) AS BIGINT) AS count
FROM product_views GROUP BY 1, 2, 3
ORDER BY advertiser_id NULLS LAST, product_id NULLS LAST, date NULLS LAST
