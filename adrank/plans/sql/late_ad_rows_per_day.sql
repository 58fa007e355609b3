-- Per day, ad rows and rows with a larger seq than some row of a later day.
WITH r AS (SELECT seq, CAST(substr(date, 1, 10) AS DATE) AS d FROM ads_views WHERE date IS NOT NULL),
     m AS (SELECT d, min(seq) AS s FROM r GROUP BY 1),
     later AS (SELECT a.d, min(b.s) AS later_min FROM m a LEFT JOIN m b ON b.d > a.d GROUP BY 1)
SELECT r.d AS date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE r.seq > later.later_min) AS BIGINT) AS late_rows
FROM r JOIN later ON r.d = later.d GROUP BY 1
