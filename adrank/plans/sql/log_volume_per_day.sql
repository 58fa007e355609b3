-- Rows and distinct capture numbers per log and day (null day included).
SELECT 'ads_views' AS log, CAST(substr(date, 1, 10) AS DATE) AS date,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT seq) AS BIGINT) AS events
FROM ads_views GROUP BY 1, 2
UNION ALL
SELECT 'product_views', CAST(substr(date, 1, 10) AS DATE),
       CAST(count(*) AS BIGINT), CAST(count(DISTINCT seq) AS BIGINT)
FROM product_views GROUP BY 1, 2
