-- History keys stored more than once, with distinct scores (null a value).
SELECT 'top_product_df' AS model, advertiser_id, product_id, date, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT count) + max(CASE WHEN count IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_scores
FROM top_product_df GROUP BY 2, 3, 4 HAVING count(*) > 1
UNION ALL
SELECT 'top_ctr_df', advertiser_id, product_id, date, CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT ctr) + max(CASE WHEN ctr IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM top_ctr_df GROUP BY 2, 3, 4 HAVING count(*) > 1
