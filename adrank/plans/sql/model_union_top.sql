-- Top 20 advertisers by distinct (date, product) over both models.
SELECT advertiser_id, CAST(count(*) AS BIGINT) AS score FROM (
  SELECT advertiser_id, date, product_id FROM top_product_df
  UNION SELECT advertiser_id, date, product_id FROM top_ctr_df)
GROUP BY 1 ORDER BY score DESC, advertiser_id LIMIT 20
