-- Both models' 2024-04-30 rows for listed advertisers.
SELECT advertiser_id, 'top_product_df' AS model, product_id, CAST(count AS DOUBLE) AS score
FROM top_product_df
WHERE date = DATE '2024-04-30' AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
UNION ALL
SELECT advertiser_id, 'top_ctr_df', product_id, ctr
FROM top_ctr_df
WHERE date = DATE '2024-04-30' AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
