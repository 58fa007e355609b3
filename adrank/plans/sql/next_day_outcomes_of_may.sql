-- Per day of May, listed advertiser and model: the next day's ad events of the ranked products.
WITH v AS (SELECT *, CAST(substr(date, 1, 10) AS DATE) AS day FROM product_views WHERE date IS NOT NULL),
     a AS (SELECT *, CAST(substr(date, 1, 10) AS DATE) AS day FROM ads_views WHERE date IS NOT NULL),
     counts AS (SELECT day, advertiser_id, product_id, count(*) FILTER (WHERE type = 'click') AS clicks,
                       count(*) FILTER (WHERE type = 'impression') AS impressions, min(seq) AS first_seq
                FROM a WHERE product_id IS NOT NULL GROUP BY 1, 2, 3),
     scored AS (SELECT 'top_ctr_df' AS model, day, advertiser_id, product_id,
                       CAST(clicks AS DOUBLE) / greatest(impressions, 1) AS score, first_seq FROM counts
                UNION ALL
                SELECT 'top_product_df', day, advertiser_id, product_id, count(*), 0
                FROM v WHERE product_id IS NOT NULL GROUP BY 1, 2, 3, 4),
     ranked AS (SELECT * FROM scored WHERE day BETWEEN DATE '2024-05-01' AND DATE '2024-05-30'
                  AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
                QUALIFY row_number() OVER (PARTITION BY model, day, advertiser_id
                                           ORDER BY score DESC, first_seq, product_id) <= 20)
SELECT r.day AS date, r.advertiser_id, r.model, count(*) AS products,
       count(*) FILTER (WHERE c.clicks > 0) AS clicked_products,
       CAST(coalesce(sum(c.impressions), 0) AS BIGINT) AS impressions,
       CAST(coalesce(sum(c.clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(c.clicks), 0) AS DOUBLE) / greatest(coalesce(sum(c.impressions), 0), 1) AS ctr
FROM ranked r LEFT JOIN counts c
  ON c.day = r.day + 1 AND c.advertiser_id = r.advertiser_id AND c.product_id = r.product_id
GROUP BY 1, 2, 3
