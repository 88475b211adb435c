-- Distinct products over both models per advertiser and stored day.
SELECT advertiser_id, date, count(DISTINCT product_id) AS distinct_products
FROM (SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
    UNION ALL
    SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM top_products_model) GROUP BY advertiser_id, date
