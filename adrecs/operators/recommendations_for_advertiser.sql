-- TopCTR list of the smallest advertiser id holding TopCTR rows on the lookup day.
WITH d AS (SELECT (SELECT max(date) - 3 FROM (SELECT date FROM top_ctr_model UNION ALL SELECT date FROM top_products_model)) AS as_of),
a AS (SELECT min(advertiser_id) AS adv FROM top_ctr_model, d WHERE date = as_of)
SELECT advertiser_id, 'TopCTR' AS model, list(product_id ORDER BY ctr DESC, product_id) AS recommendations
FROM top_ctr_model, d, a WHERE date = as_of AND advertiser_id = adv
GROUP BY advertiser_id
