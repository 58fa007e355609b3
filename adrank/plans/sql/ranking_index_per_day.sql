-- Every day's most-viewed ranking numbered from 0 by advertiser, count desc, product.
WITH counts AS (
  SELECT advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE) AS date, count(*) AS cnt
  FROM product_views
  WHERE date IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
  GROUP BY 1, 2, 3
), top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY advertiser_id, date ORDER BY cnt DESC, product_id) AS rn
                 FROM counts) WHERE rn <= 20
)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY advertiser_id, cnt DESC, product_id) - 1 AS BIGINT) AS index,
       advertiser_id, product_id, CAST(cnt AS BIGINT) AS count
FROM top
