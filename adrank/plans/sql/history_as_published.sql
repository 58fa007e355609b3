-- Both history tables as one table with the other model's score null.
SELECT 'top_product_df' AS model, advertiser_id, product_id, date, count, CAST(NULL AS DOUBLE) AS ctr
FROM top_product_df
UNION ALL
SELECT 'top_ctr_df', advertiser_id, product_id, date, CAST(NULL AS BIGINT), ctr FROM top_ctr_df
