-- Per listed advertiser: the 20 products with the highest smoothed click-through rate.
WITH c AS (SELECT advertiser_id, product_id, count(*) FILTER (WHERE type = 'click') AS clicks,
                  count(*) FILTER (WHERE type = 'impression') AS impressions
           FROM ads_views WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
           GROUP BY 1, 2),
     means AS (SELECT advertiser_id, sum(clicks) / sum(impressions) AS m, avg(impressions) AS i
               FROM c WHERE impressions > 0 GROUP BY 1),
     priors AS (SELECT advertiser_id, any_value(m) AS m,
                       greatest(sum(impressions * (clicks / impressions - m) ** 2) / sum(impressions)
                                - any_value(m) / any_value(i), 0) AS s
                FROM c JOIN means USING (advertiser_id) WHERE impressions > 0 GROUP BY 1)
SELECT advertiser_id, product_id,
       round(coalesce(CASE WHEN impressions > 0 AND s > 0
                           THEN m + s * (clicks / impressions - m) / (s + m / impressions) ELSE m END, 0), 9) AS score,
       clicks, impressions
FROM c LEFT JOIN priors USING (advertiser_id)
QUALIFY row_number() OVER (PARTITION BY advertiser_id ORDER BY score DESC, product_id) <= 20
