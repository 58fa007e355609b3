-- Per listed advertiser and day of the week after 24 May: its mean ad events on that weekday in the three weeks before.
WITH n AS (SELECT advertiser_id, CAST(substr(date, 1, 10) AS DATE) AS day FROM ads_views
           WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)),
     known AS (SELECT * FROM n WHERE day <= DATE '2024-05-24')
SELECT a.advertiser_id, CAST(d AS DATE) AS date,
       (SELECT count(*) FROM known k WHERE k.advertiser_id = a.advertiser_id AND k.day IN (d - 7, d - 14, d - 21)) / 3 AS events
FROM (SELECT DISTINCT advertiser_id FROM known) a,
     (SELECT CAST(t.d AS DATE) AS d FROM range(DATE '2024-05-25', DATE '2024-06-01', INTERVAL 1 DAY) t(d)) days
