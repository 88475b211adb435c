-- Products both models hold per advertiser on the lookup day.
SELECT c.advertiser_id, count(*) AS overlapping_products
FROM top_ctr_model c JOIN top_products_model v USING (advertiser_id, product_id, date)
WHERE c.date = (SELECT max(date) - 3 FROM (SELECT date FROM top_ctr_model UNION ALL SELECT date FROM top_products_model))
GROUP BY c.advertiser_id
