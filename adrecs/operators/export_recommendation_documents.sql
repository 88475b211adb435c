-- One JSON document per advertiser and model with the lookup day's list.
WITH recs AS (
    SELECT advertiser_id, model, list(product_id ORDER BY metric DESC, product_id) AS recommendations
    FROM (SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
    UNION ALL
    SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM top_products_model) WHERE date = (SELECT max(date) - 3 FROM (SELECT date FROM top_ctr_model UNION ALL SELECT date FROM top_products_model))
    GROUP BY advertiser_id, model
)
SELECT advertiser_id, model,
       CAST(json_object('advertiser', advertiser_id, 'model', model, 'recommendations', recommendations) AS VARCHAR)
           AS document
FROM recs
