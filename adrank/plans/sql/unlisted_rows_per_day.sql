-- Per day of either log, rows whose advertiser is not listed.
WITH a AS (SELECT CAST(substr(date, 1, 10) AS DATE) AS d,
                  count(*) FILTER (WHERE advertiser_id IS NULL OR advertiser_id NOT IN (SELECT advertiser_id FROM advertiser_ids)) AS n
           FROM ads_views WHERE date IS NOT NULL GROUP BY 1),
     v AS (SELECT CAST(substr(date, 1, 10) AS DATE) AS d,
                  count(*) FILTER (WHERE advertiser_id IS NULL OR advertiser_id NOT IN (SELECT advertiser_id FROM advertiser_ids)) AS n
           FROM product_views WHERE date IS NOT NULL GROUP BY 1)
SELECT coalesce(a.d, v.d) AS date, CAST(coalesce(a.n, 0) AS BIGINT) AS ad_events,
       CAST(coalesce(v.n, 0) AS BIGINT) AS product_views
FROM a FULL JOIN v ON a.d = v.d
