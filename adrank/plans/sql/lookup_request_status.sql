-- Status of each (ad-log advertiser, model name) request.
WITH ids AS (SELECT DISTINCT advertiser_id FROM ads_views WHERE advertiser_id IS NOT NULL),
models AS (SELECT unnest(['top_product_df', 'top_ctr_df', 'top_views']) AS model)
SELECT i.advertiser_id, m.model,
       CASE WHEN m.model NOT IN ('top_product_df', 'top_ctr_df') THEN 'unknown_model'
            WHEN i.advertiser_id NOT IN (SELECT advertiser_id FROM advertiser_ids) THEN 'unknown_advertiser'
            ELSE 'ok' END AS status
FROM ids i, models m
