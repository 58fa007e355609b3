-- 2024-04-30 CTR-model rows of the advertiser with the most rows in
-- top_product_df, best first with null rates first.
WITH adv AS (
  SELECT advertiser_id FROM top_product_df GROUP BY 1
  ORDER BY count(*) DESC, advertiser_id LIMIT 1
)
SELECT product_id, 'top_ctr_df' AS model, ctr
FROM top_ctr_df
WHERE advertiser_id = (SELECT advertiser_id FROM adv) AND date = DATE '2024-04-30'
ORDER BY ctr DESC NULLS FIRST, product_id
