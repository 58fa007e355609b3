-- Per log and advertiser: the day up to which its share of the log differs most from its share later.
WITH e AS (SELECT 'product_views' AS log, advertiser_id, CAST(substr(date, 1, 10) AS DATE) AS day FROM product_views
           UNION ALL SELECT 'ads_views', advertiser_id, CAST(substr(date, 1, 10) AS DATE) FROM ads_views),
     rows AS (SELECT * FROM e WHERE day IS NOT NULL AND advertiser_id IS NOT NULL),
     days AS (SELECT log, day, sum(count(*)) OVER (PARTITION BY log ORDER BY day) AS up_to,
                     sum(count(*)) OVER (PARTITION BY log) AS total FROM rows GROUP BY 1, 2),
     own AS (SELECT log, advertiser_id, count(*) AS events FROM rows GROUP BY 1, 2),
     grid AS (SELECT o.log, o.advertiser_id, o.events, d.day, d.up_to, d.total,
                     coalesce(sum(n) OVER (PARTITION BY o.log, o.advertiser_id ORDER BY d.day), 0) AS own_to
              FROM own o JOIN days d ON d.log = o.log
              LEFT JOIN (SELECT log, advertiser_id, day, count(*) AS n FROM rows GROUP BY 1, 2, 3) x
                ON x.log = o.log AND x.advertiser_id = o.advertiser_id AND x.day = d.day)
SELECT log, advertiser_id, events, day AS date, abs(own_to / events - up_to / total) AS distance, own_to / up_to AS before,
       CASE WHEN total > up_to THEN (events - own_to) / (total - up_to) END AS after,
       abs(own_to / events - up_to / total) * sqrt(events) > 1.63 AS alarm
FROM grid
QUALIFY row_number() OVER (PARTITION BY log, advertiser_id ORDER BY abs(own_to * total - up_to * events) DESC, day) = 1
