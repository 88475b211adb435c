-- Stored TopCTR rows of the seven days ending on the lookup day.
SELECT advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
WHERE date BETWEEN (SELECT max(date) - 3 FROM (SELECT date FROM top_ctr_model UNION ALL SELECT date FROM top_products_model)) - 6 AND (SELECT max(date) - 3 FROM (SELECT date FROM top_ctr_model UNION ALL SELECT date FROM top_products_model))
