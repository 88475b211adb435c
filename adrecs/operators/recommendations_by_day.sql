-- Ordered lists per advertiser, model and stored day.
SELECT advertiser_id, model, date, list(product_id ORDER BY metric DESC, product_id) AS recommendations
FROM (SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
    UNION ALL
    SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM top_products_model) GROUP BY advertiser_id, model, date
