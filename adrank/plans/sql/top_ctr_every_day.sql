-- The CTR ranking (zero impressions count as one) for every day.
WITH counts AS (
  SELECT advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE) AS date,
         count(*) FILTER (WHERE type = 'click') AS clicks,
         count(*) FILTER (WHERE type = 'impression') AS impressions,
         min(seq) AS first_seq
  FROM ads_views
  WHERE date IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
  GROUP BY 1, 2, 3
), rated AS (
  SELECT *, CAST(clicks AS DOUBLE) / greatest(impressions, 1) AS ctr FROM counts
)
SELECT advertiser_id, product_id, date, ctr
FROM (SELECT *, row_number() OVER (PARTITION BY advertiser_id, date
                                   ORDER BY ctr DESC, first_seq, product_id) AS rn
      FROM rated)
WHERE rn <= 20
