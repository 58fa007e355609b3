-- The 20 most viewed products per listed advertiser, for every day.
WITH counts AS (
  SELECT advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE) AS date, count(*) AS cnt
  FROM product_views
  WHERE date IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
  GROUP BY 1, 2, 3
)
SELECT advertiser_id, product_id, date, CAST(cnt AS BIGINT) AS count
FROM (SELECT *, row_number() OVER (PARTITION BY advertiser_id, date ORDER BY cnt DESC, product_id) AS rn
      FROM counts)
WHERE rn <= 20
