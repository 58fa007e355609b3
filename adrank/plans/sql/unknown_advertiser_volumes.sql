-- Unlisted advertisers of either log with their row counts.
WITH a AS (SELECT advertiser_id, count(*) AS n FROM ads_views WHERE advertiser_id IS NOT NULL GROUP BY 1),
     v AS (SELECT advertiser_id, count(*) AS n FROM product_views WHERE advertiser_id IS NOT NULL GROUP BY 1)
SELECT coalesce(a.advertiser_id, v.advertiser_id) AS advertiser_id,
       CAST(coalesce(a.n, 0) AS BIGINT) AS ad_events, CAST(coalesce(v.n, 0) AS BIGINT) AS product_views
FROM a FULL JOIN v ON a.advertiser_id = v.advertiser_id
WHERE coalesce(a.advertiser_id, v.advertiser_id) NOT IN (SELECT advertiser_id FROM advertiser_ids)
