-- Per advertiser and day ranked by both models: common products and rank-biased overlap, p = 0.9.
WITH scored AS (SELECT 'p' AS model, advertiser_id, date, product_id, max(count) AS score FROM top_product_df GROUP BY 1, 2, 3, 4
                UNION ALL SELECT 'c', advertiser_id, date, product_id, max(ctr) FROM top_ctr_df GROUP BY 1, 2, 3, 4),
     places AS (SELECT *, row_number() OVER (PARTITION BY model, advertiser_id, date
                                             ORDER BY score DESC NULLS FIRST, product_id) AS place
                FROM scored WHERE product_id IS NOT NULL),
     sizes AS (SELECT advertiser_id, date, max(place) FILTER (WHERE model = 'p') AS a, max(place) FILTER (WHERE model = 'c') AS b
               FROM places GROUP BY 1, 2 HAVING count(DISTINCT model) = 2),
     shared AS (SELECT advertiser_id, date, greatest(x.place, y.place) AS depth
                FROM places x JOIN places y USING (advertiser_id, date, product_id) WHERE x.model = 'p' AND y.model = 'c'),
     x AS (SELECT advertiser_id, date, least(a, b) AS s, greatest(a, b) AS l, d,
                  (SELECT count(*) FROM shared h WHERE h.advertiser_id = z.advertiser_id AND h.date = z.date AND depth <= d) AS n
           FROM sizes z, range(1, 1000) t(d) WHERE d <= greatest(a, b)),
     ends AS (SELECT *, max(n) FILTER (WHERE d = s) OVER w AS xs, max(n) FILTER (WHERE d = l) OVER w AS xl
              FROM x WINDOW w AS (PARTITION BY advertiser_id, date))
SELECT advertiser_id, date, any_value(xl) AS common,
       0.1 / 0.9 * sum((n / d + CASE WHEN d > s THEN xs * (d - s) / (s * d) ELSE 0 END) * 0.9 ** d)
       + any_value(((xl - xs) / l + xs / s) * 0.9 ** l) AS agreement
FROM ends GROUP BY 1, 2
