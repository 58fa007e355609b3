-- Most-viewed rows since 2024-04-24 of the busiest advertiser, newest first.
WITH adv AS (
  SELECT advertiser_id FROM top_product_df GROUP BY 1
  ORDER BY count(*) DESC, advertiser_id LIMIT 1
)
SELECT product_id, model, count FROM (
  SELECT product_id, 'top_product_df' AS model, count, date
  FROM top_product_df
  WHERE advertiser_id = (SELECT advertiser_id FROM adv) AND date >= DATE '2024-04-24'
  ORDER BY date DESC, count DESC, product_id)
