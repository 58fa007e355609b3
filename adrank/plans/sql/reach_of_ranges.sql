-- Per listed advertiser and range of 7 or 28 days: distinct products viewed, advertised, in either log and in both.
WITH e AS (SELECT 'v' AS log, advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE) AS day FROM product_views
           UNION SELECT 'a', advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE) FROM ads_views),
     ranges AS (SELECT CAST(d AS DATE) AS date, n AS days
                FROM range(DATE '2024-05-01', DATE '2024-06-01', INTERVAL 1 DAY) t(d), (VALUES (7), (28)) v(n)),
     p AS (SELECT advertiser_id, date, days, product_id, bool_or(log = 'v') AS v, bool_or(log = 'a') AS a
           FROM e JOIN ranges ON day BETWEEN date - days + 1 AND date
           WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) GROUP BY ALL)
SELECT advertiser_id, date, days, CAST(count(product_id) FILTER (WHERE v) AS DOUBLE) AS viewed,
       CAST(count(product_id) FILTER (WHERE a) AS DOUBLE) AS advertised, CAST(count(product_id) AS DOUBLE) AS either,
       CAST(count(product_id) FILTER (WHERE v AND a) AS DOUBLE) AS both
FROM p GROUP BY 1, 2, 3
