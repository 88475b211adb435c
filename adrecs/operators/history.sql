-- Stored rows of both models dated on or after the lookup day minus 7.
SELECT advertiser_id, date, model, product_id FROM (SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
    UNION ALL
    SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM top_products_model)
WHERE date >= (SELECT max(date) - 3 FROM (SELECT date FROM top_ctr_model UNION ALL SELECT date FROM top_products_model)) - 7
