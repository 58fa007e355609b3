-- Every advertiser of either history table.
SELECT advertiser_id FROM top_product_df UNION SELECT advertiser_id FROM top_ctr_df
