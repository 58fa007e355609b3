-- Each model's distinct advertisers.
SELECT DISTINCT 'top_product_df' AS model, advertiser_id FROM top_product_df
UNION ALL
SELECT DISTINCT 'top_ctr_df', advertiser_id FROM top_ctr_df
