-- Clicks, impressions and clicks / max(impressions, 1) per listed pair and day.
SELECT advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE) AS date,
       CAST(count(*) FILTER (WHERE type = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE type = 'impression') AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE type = 'click') AS DOUBLE)
         / greatest(count(*) FILTER (WHERE type = 'impression'), 1) AS ctr
FROM ads_views
WHERE date IS NOT NULL AND product_id IS NOT NULL
  AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
GROUP BY 1, 2, 3
