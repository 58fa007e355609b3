-- CTR-model rows since 2024-04-24 of the busiest advertiser, newest first.
WITH adv AS (
  SELECT advertiser_id FROM top_product_df GROUP BY 1
  ORDER BY count(*) DESC, advertiser_id LIMIT 1
)
SELECT product_id, model, ctr FROM (
  SELECT product_id, 'top_ctr_df' AS model, ctr, date
  FROM top_ctr_df
  WHERE advertiser_id = (SELECT advertiser_id FROM adv) AND date >= DATE '2024-04-24'
  ORDER BY date DESC, ctr DESC NULLS FIRST, product_id)
