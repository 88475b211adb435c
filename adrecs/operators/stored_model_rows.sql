-- All stored rows of both tables, tagged by model.
SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
    UNION ALL
    SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM top_products_model
