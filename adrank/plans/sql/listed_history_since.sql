-- Both models' rows since 2024-04-24 for listed advertisers, with the date.
SELECT advertiser_id, 'top_product_df' AS model, product_id, date, CAST(count AS DOUBLE) AS score
FROM top_product_df
WHERE date >= DATE '2024-04-24' AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
UNION ALL
SELECT advertiser_id, 'top_ctr_df', product_id, date, ctr
FROM top_ctr_df
WHERE date >= DATE '2024-04-24' AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
