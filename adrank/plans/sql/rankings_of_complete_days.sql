-- Both rankings of every day that closed in both logs, from rows captured before it closed, copies once.
WITH e AS (SELECT DISTINCT 'v' AS log, seq, advertiser_id, product_id, '' AS type, CAST(substr(date, 1, 10) AS DATE) AS day
           FROM product_views WHERE date IS NOT NULL
           UNION ALL
           SELECT DISTINCT 'a', seq, advertiser_id, product_id, type, CAST(substr(date, 1, 10) AS DATE)
           FROM ads_views WHERE date IS NOT NULL),
     firsts AS (SELECT log, day, min(seq) AS seq FROM e GROUP BY 1, 2),
     closed AS (SELECT f.log, d.day, min(f.seq) AS closing FROM (SELECT DISTINCT day FROM e) d
                JOIN firsts f ON f.day >= d.day + 3 GROUP BY 1, 2),
     used AS (SELECT e.* FROM e JOIN closed c USING (log, day)
              WHERE seq < closing AND day IN (SELECT day FROM closed GROUP BY 1 HAVING count(*) = 2)
                AND product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)),
     counts AS (SELECT log, advertiser_id, product_id, day, count(*) AS n, count(*) FILTER (WHERE type = 'click') AS clicks,
                       count(*) FILTER (WHERE type = 'impression') AS impressions, min(seq) AS seq FROM used GROUP BY 1, 2, 3, 4)
SELECT 'top_product_df' AS model, advertiser_id, product_id, day AS date, n AS count, CAST(NULL AS DOUBLE) AS ctr
FROM counts WHERE log = 'v' QUALIFY row_number() OVER (PARTITION BY advertiser_id, day ORDER BY n DESC, product_id) <= 20
UNION ALL
(SELECT 'top_ctr_df', advertiser_id, product_id, day, NULL, clicks / greatest(impressions, 1)
 FROM counts WHERE log = 'a'
 QUALIFY row_number() OVER (PARTITION BY advertiser_id, day ORDER BY clicks / greatest(impressions, 1) DESC, seq, product_id) <= 20)
