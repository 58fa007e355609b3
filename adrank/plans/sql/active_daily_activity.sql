-- Per listed advertiser and day: views, impressions, clicks, distinct products.
WITH v AS (SELECT advertiser_id, CAST(substr(date, 1, 10) AS DATE) AS d, count(*) AS views,
                  count(DISTINCT product_id) AS products
           FROM product_views WHERE date IS NOT NULL
             AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) GROUP BY 1, 2),
     a AS (SELECT advertiser_id, CAST(substr(date, 1, 10) AS DATE) AS d,
                  count(*) FILTER (WHERE type = 'impression') AS impressions,
                  count(*) FILTER (WHERE type = 'click') AS clicks
           FROM ads_views WHERE date IS NOT NULL
             AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) GROUP BY 1, 2)
SELECT coalesce(v.advertiser_id, a.advertiser_id) AS advertiser_id, coalesce(v.d, a.d) AS date,
       CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(impressions, 0) AS BIGINT) AS impressions,
       CAST(coalesce(clicks, 0) AS BIGINT) AS clicks, CAST(coalesce(products, 0) AS BIGINT) AS products
FROM v FULL JOIN a ON v.advertiser_id = a.advertiser_id AND v.d = a.d
