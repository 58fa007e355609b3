-- Per day, listed advertiser and model: products ranked with and without late rows.
WITH v AS (SELECT *, CAST(substr(date, 1, 10) AS DATE) AS day FROM product_views WHERE date IS NOT NULL),
     a AS (SELECT *, CAST(substr(date, 1, 10) AS DATE) AS day FROM ads_views WHERE date IS NOT NULL),
     vl AS (SELECT v.*, coalesce(seq > (SELECT min(seq) FROM v o WHERE o.day > d.day), false) AS late
            FROM v JOIN (SELECT DISTINCT day FROM v) d USING (day)),
     al AS (SELECT a.*, coalesce(seq > (SELECT min(seq) FROM a o WHERE o.day > d.day), false) AS late
            FROM a JOIN (SELECT DISTINCT day FROM a) d USING (day)),
     runs AS (SELECT unnest([1, 2]) AS run),
     vc AS (SELECT run, day, advertiser_id, product_id, count(*) AS score, 0 AS first_seq
            FROM vl, runs WHERE (run = 2 OR NOT late) AND product_id IS NOT NULL GROUP BY 1, 2, 3, 4),
     ac AS (SELECT run, day, advertiser_id, product_id, CAST(count(*) FILTER (WHERE type = 'click') AS DOUBLE)
                   / greatest(count(*) FILTER (WHERE type = 'impression'), 1) AS score, min(seq) AS first_seq
            FROM al, runs WHERE (run = 2 OR NOT late) AND product_id IS NOT NULL GROUP BY 1, 2, 3, 4),
     both_models AS (SELECT 'top_product_df' AS model, * FROM vc UNION ALL SELECT 'top_ctr_df', * FROM ac),
     ranked AS (SELECT * FROM both_models WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
                QUALIFY row_number() OVER (PARTITION BY model, run, day, advertiser_id
                                           ORDER BY score DESC, first_seq, product_id) <= 20),
     sides AS (SELECT model, day, advertiser_id, product_id, sum(run) AS s FROM ranked GROUP BY ALL)
SELECT day AS date, advertiser_id, model, count(*) FILTER (WHERE s = 3) AS kept,
       count(*) FILTER (WHERE s = 2) AS added, count(*) FILTER (WHERE s = 1) AS dropped
FROM sides GROUP BY ALL
