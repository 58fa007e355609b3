-- The zero-rule CTR ranking for every day.
WITH counts AS (
  SELECT advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE) AS date,
         count(*) FILTER (WHERE type = 'click') AS clicks,
         count(*) FILTER (WHERE type = 'impression') AS impressions
  FROM ads_views
  WHERE date IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
  GROUP BY 1, 2, 3
), rated AS (
  SELECT *, CASE WHEN impressions > 0 THEN CAST(clicks AS DOUBLE) / impressions ELSE 0.0 END AS ctr
  FROM counts WHERE clicks + impressions > 0
)
SELECT advertiser_id, product_id, date, ctr
FROM (SELECT *, row_number() OVER (PARTITION BY advertiser_id, date ORDER BY ctr DESC, product_id) AS rn
      FROM rated)
WHERE rn <= 20
