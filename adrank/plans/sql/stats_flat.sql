-- All service statistics in one flat table.
SELECT 'advertisers' AS metric, CAST(NULL AS VARCHAR) AS model, advertiser_id, CAST(NULL AS BIGINT) AS score
FROM (SELECT advertiser_id FROM top_product_df UNION SELECT advertiser_id FROM top_ctr_df)
UNION ALL
SELECT 'volume', 'top_product_df', * FROM (
  SELECT advertiser_id, CAST(count(product_id) AS BIGINT) AS v
  FROM top_product_df WHERE date >= DATE '2024-04-24'
  GROUP BY 1 ORDER BY v DESC, advertiser_id LIMIT 20)
UNION ALL
SELECT 'volume', 'top_ctr_df', * FROM (
  SELECT advertiser_id, CAST(count(product_id) AS BIGINT) AS v
  FROM top_ctr_df WHERE date >= DATE '2024-04-24'
  GROUP BY 1 ORDER BY v DESC, advertiser_id LIMIT 20)
UNION ALL
SELECT 'model_union', NULL, * FROM (
  SELECT advertiser_id, CAST(count(*) AS BIGINT) AS s FROM (
    SELECT advertiser_id, date, product_id FROM top_product_df
    UNION SELECT advertiser_id, date, product_id FROM top_ctr_df)
  GROUP BY 1 ORDER BY s DESC, advertiser_id LIMIT 20)
