WITH published AS (
    SELECT 'top_product_df' AS model, advertiser_id, date, product_id FROM top_product_df
    UNION ALL
    SELECT 'top_ctr_df', advertiser_id, date, product_id FROM top_ctr_df
), days AS (
    SELECT model, advertiser_id, date,
           lag(date) OVER (PARTITION BY model, advertiser_id ORDER BY date) AS previous_date
    FROM (SELECT DISTINCT model, advertiser_id, date FROM published)
), products AS (
    SELECT DISTINCT * FROM published WHERE product_id IS NOT NULL
), changes AS (
    SELECT d.model, d.advertiser_id, d.date, p.product_id, 1 AS now, 0 AS before
    FROM days d JOIN products p ON (p.model, p.advertiser_id, p.date) = (d.model, d.advertiser_id, d.date)
    UNION ALL
    SELECT d.model, d.advertiser_id, d.date, p.product_id, 0, 1
    FROM days d JOIN products p ON (p.model, p.advertiser_id, p.date) = (d.model, d.advertiser_id, d.previous_date)
), sides AS (
    SELECT model, advertiser_id, date, product_id, max(now) AS now, max(before) AS before
    FROM changes GROUP BY ALL
)
SELECT d.model, d.advertiser_id, CAST(d.date AS DATE) AS date, CAST(d.previous_date AS DATE) AS previous_date,
       CAST(count(*) FILTER (s.now = 1 AND s.before = 1) AS BIGINT) AS kept,
       CAST(count(*) FILTER (s.now = 1 AND s.before = 0) AS BIGINT) AS added,
       CAST(count(*) FILTER (s.now = 0 AND s.before = 1) AS BIGINT) AS dropped
FROM days d LEFT JOIN sides s ON (s.model, s.advertiser_id, s.date) = (d.model, d.advertiser_id, d.date)
WHERE d.previous_date IS NOT NULL
GROUP BY ALL
