-- Five advertisers with most distinct products over both models on the lookup day.
SELECT advertiser_id, count(DISTINCT product_id) AS distinct_products
FROM (SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
    UNION ALL
    SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM top_products_model) WHERE date = (SELECT max(date) - 3 FROM (SELECT date FROM top_ctr_model UNION ALL SELECT date FROM top_products_model))
GROUP BY advertiser_id ORDER BY distinct_products DESC, advertiser_id LIMIT 5
