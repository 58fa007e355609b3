-- Both volume top-20 lists, most-viewed first.
SELECT model, advertiser_id, volume FROM (
  SELECT 0 AS m, 'top_product_df' AS model, * FROM (
    SELECT advertiser_id, CAST(count(product_id) AS BIGINT) AS volume
    FROM top_product_df WHERE date >= DATE '2024-04-24'
    GROUP BY 1 ORDER BY volume DESC, advertiser_id LIMIT 20)
  UNION ALL
  SELECT 1, 'top_ctr_df', * FROM (
    SELECT advertiser_id, CAST(count(product_id) AS BIGINT) AS volume
    FROM top_ctr_df WHERE date >= DATE '2024-04-24'
    GROUP BY 1 ORDER BY volume DESC, advertiser_id LIMIT 20))
ORDER BY m, volume DESC, advertiser_id
