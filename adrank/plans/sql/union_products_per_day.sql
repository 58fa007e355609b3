-- Distinct products (null counted once) of both models per advertiser and date.
SELECT advertiser_id, date, CAST(count(*) AS BIGINT) AS products FROM (
  SELECT advertiser_id, date, product_id FROM top_product_df
  UNION SELECT advertiser_id, date, product_id FROM top_ctr_df)
GROUP BY 1, 2
