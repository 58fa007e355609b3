-- Listed ad events of 2024-05-15 with their pair's click and impression totals.
WITH r AS (SELECT * FROM ads_views
           WHERE CAST(substr(date, 1, 10) AS DATE) = DATE '2024-05-15' AND product_id IS NOT NULL
             AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids))
SELECT seq, advertiser_id, product_id, type,
       CAST(count(*) FILTER (WHERE type = 'click') OVER (PARTITION BY advertiser_id, product_id) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE type = 'impression') OVER (PARTITION BY advertiser_id, product_id) AS BIGINT) AS impressions
FROM r
