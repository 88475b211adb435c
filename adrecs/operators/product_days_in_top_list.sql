-- Stored days per model, advertiser and product over the seven days ending on the latest day.
SELECT model, advertiser_id, product_id, count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date
FROM (SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
    UNION ALL
    SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM top_products_model) WHERE date BETWEEN (SELECT max(date) - 3 FROM (SELECT date FROM top_ctr_model UNION ALL SELECT date FROM top_products_model)) - 6 AND (SELECT max(date) - 3 FROM (SELECT date FROM top_ctr_model UNION ALL SELECT date FROM top_products_model))
GROUP BY ALL
