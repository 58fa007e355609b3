-- The history after appending the 2024-05-15 rankings of both models.
SELECT 'top_product_df' AS model, advertiser_id, product_id, date, count, CAST(NULL AS DOUBLE) AS ctr
FROM top_product_df
UNION ALL
SELECT 'top_ctr_df', advertiser_id, product_id, date, CAST(NULL AS BIGINT), ctr FROM top_ctr_df
UNION ALL
SELECT 'top_product_df' AS model, advertiser_id, product_id, date, count, CAST(NULL AS DOUBLE) AS ctr FROM (
WITH counts AS (
  SELECT advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE) AS date, count(*) AS cnt
  FROM product_views
  WHERE CAST(substr(date, 1, 10) AS DATE) = DATE '2024-05-15'
    AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
  GROUP BY 1, 2, 3
)
SELECT advertiser_id, product_id, date, CAST(cnt AS BIGINT) AS count
FROM (SELECT *, row_number() OVER (PARTITION BY advertiser_id, date ORDER BY cnt DESC, product_id) AS rn
      FROM counts)
WHERE rn <= 20
)
UNION ALL
SELECT 'top_ctr_df' AS model, advertiser_id, product_id, date, CAST(NULL AS BIGINT) AS count, ctr FROM (
WITH counts AS (
  SELECT advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE) AS date,
         count(*) FILTER (WHERE type = 'click') AS clicks,
         count(*) FILTER (WHERE type = 'impression') AS impressions,
         min(seq) AS first_seq
  FROM ads_views
  WHERE CAST(substr(date, 1, 10) AS DATE) = DATE '2024-05-15'
    AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
  GROUP BY 1, 2, 3
), rated AS (
  SELECT *, CAST(clicks AS DOUBLE) / greatest(impressions, 1) AS ctr FROM counts
)
SELECT advertiser_id, product_id, date, ctr, CAST(impressions AS BIGINT) AS impressions,
       CAST(clicks AS BIGINT) AS clicks
FROM (SELECT *, row_number() OVER (PARTITION BY advertiser_id, date
                                   ORDER BY ctr DESC, first_seq, product_id) AS rn
      FROM rated)
WHERE rn <= 20
)
