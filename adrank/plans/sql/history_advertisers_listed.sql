-- Each advertiser of either history table, with whether it is listed.
SELECT advertiser_id, advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AS is_active
FROM (SELECT advertiser_id FROM top_product_df UNION SELECT advertiser_id FROM top_ctr_df)
