-- CTR per advertiser, product and day over every ad event, rounded to four
-- decimals by the exact binary value (ties to even), 0 without impressions.
WITH c AS (
  SELECT advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE) AS date,
         count(*) FILTER (WHERE type = 'click') AS clicks,
         count(*) FILTER (WHERE type = 'impression') AS impressions
  FROM ads_views GROUP BY 1, 2, 3
), x AS (
  SELECT *, CASE WHEN impressions > 0 THEN CAST(clicks AS DOUBLE) / impressions ELSE 0.0 END AS v FROM c
), e AS (
  SELECT *, v * 10000.0 AS p, v * 134217729.0 - (v * 134217729.0 - v) AS h FROM x
), f AS (
  SELECT *, (h * 10000.0 - p) + (v - h) * 10000.0 AS err, floor(p) AS fl FROM e
)
SELECT advertiser_id, product_id, date,
       CASE WHEN p - fl = 0.5 AND err > 0 THEN fl + 1
            WHEN p - fl = 0.5 AND err < 0 THEN fl
            ELSE round_even(p, 0) END / 10000.0 AS ctr
FROM f
ORDER BY advertiser_id NULLS LAST, product_id NULLS LAST, date NULLS LAST
