-- 2024-04-30 most-viewed rows of the advertiser with the most rows in
-- top_product_df (ties: smaller id), best first.
WITH adv AS (
  SELECT advertiser_id FROM top_product_df GROUP BY 1
  ORDER BY count(*) DESC, advertiser_id LIMIT 1
)
SELECT product_id, 'top_product_df' AS model, count
FROM top_product_df
WHERE advertiser_id = (SELECT advertiser_id FROM adv) AND date = DATE '2024-04-30'
ORDER BY count DESC, product_id
