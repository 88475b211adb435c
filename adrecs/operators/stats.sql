-- The three statistics of the lookup day in one row.
WITH d AS (SELECT (SELECT max(date) - 3 FROM (SELECT date FROM top_ctr_model UNION ALL SELECT date FROM top_products_model)) AS as_of),
variation AS (
    SELECT advertiser_id, count(DISTINCT product_id) AS distinct_products
    FROM (SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
    UNION ALL
    SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM top_products_model), d WHERE date = as_of
    GROUP BY advertiser_id ORDER BY distinct_products DESC, advertiser_id LIMIT 5
), overlap AS (
    SELECT c.advertiser_id, count(*) AS overlapping_products
    FROM top_ctr_model c JOIN top_products_model v USING (advertiser_id, product_id, date), d
    WHERE c.date = as_of GROUP BY c.advertiser_id
)
SELECT
    (SELECT count(DISTINCT advertiser_id) FROM (SELECT advertiser_id FROM top_ctr_model
                                               UNION SELECT advertiser_id FROM top_products_model)) AS advertisers_count,
    (SELECT coalesce(list({'advertiser_id': advertiser_id, 'distinct_products': distinct_products}
                          ORDER BY distinct_products DESC, advertiser_id), []) FROM variation) AS top_advertisers_variation,
    (SELECT coalesce(list({'advertiser_id': advertiser_id, 'overlapping_products': overlapping_products}
                          ORDER BY overlapping_products DESC, advertiser_id), []) FROM overlap) AS model_overlap
