-- Top 20 advertisers by CTR-model rows with a product since 2024-04-24.
SELECT advertiser_id, CAST(count(product_id) AS BIGINT) AS volume
FROM top_ctr_df WHERE date >= DATE '2024-04-24'
GROUP BY 1 ORDER BY volume DESC, advertiser_id LIMIT 20
