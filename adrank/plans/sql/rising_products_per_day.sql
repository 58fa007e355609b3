-- Per listed advertiser and day: the 20 products whose fast average of daily views is most above the slow one.
WITH RECURSIVE v AS (SELECT *, CAST(substr(date, 1, 10) AS DATE) AS day FROM product_views WHERE date IS NOT NULL),
     n AS (SELECT advertiser_id, product_id, day, count(*) AS views FROM v
           WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) GROUP BY 1, 2, 3),
     levels AS (SELECT advertiser_id, product_id, (SELECT min(day) FROM v) AS day, 0 AS views,
                       CAST(0 AS DOUBLE) AS fast, CAST(0 AS DOUBLE) AS slow, true AS opening
                FROM n GROUP BY 1, 2
                UNION ALL
                SELECT l.advertiser_id, l.product_id, CAST(l.day + CASE WHEN opening THEN 0 ELSE 1 END AS DATE),
                       coalesce(n.views, 0), fast + (coalesce(n.views, 0) - fast) / 2, slow + (coalesce(n.views, 0) - slow) / 8, false
                FROM levels l LEFT JOIN n ON n.advertiser_id = l.advertiser_id AND n.product_id = l.product_id
                                         AND n.day = l.day + CASE WHEN opening THEN 0 ELSE 1 END
                WHERE l.day + CASE WHEN opening THEN 0 ELSE 1 END <= (SELECT max(day) FROM v))
SELECT advertiser_id, product_id, day AS date, CAST(views AS BIGINT) AS views, round(fast - slow, 9) AS score
FROM levels WHERE NOT opening AND round(fast - slow, 9) > 0
QUALIFY row_number() OVER (PARTITION BY advertiser_id, day ORDER BY round(fast - slow, 9) DESC, product_id) <= 20
