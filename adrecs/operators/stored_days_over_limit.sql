-- Advertiser-days with more than 20 stored rows, per model.
SELECT model, advertiser_id, date, count(*) AS products FROM (SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
    UNION ALL
    SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM top_products_model)
GROUP BY ALL HAVING count(*) > 20
