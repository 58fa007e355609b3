-- Listed advertisers with no 2024-04-30 row in either history table.
SELECT DISTINCT advertiser_id FROM advertiser_ids
WHERE advertiser_id NOT IN (SELECT advertiser_id FROM top_product_df WHERE date = DATE '2024-04-30')
  AND advertiser_id NOT IN (SELECT advertiser_id FROM top_ctr_df WHERE date = DATE '2024-04-30')
