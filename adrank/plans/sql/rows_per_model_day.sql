-- Rows with a product per model, advertiser and date.
SELECT 'top_product_df' AS model, advertiser_id, date, CAST(count(product_id) AS BIGINT) AS products
FROM top_product_df GROUP BY 1, 2, 3
UNION ALL
SELECT 'top_ctr_df', advertiser_id, date, CAST(count(product_id) AS BIGINT)
FROM top_ctr_df GROUP BY 1, 2, 3
