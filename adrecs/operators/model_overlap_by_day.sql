-- Products both models hold per advertiser and day.
SELECT c.advertiser_id, c.date, count(*) AS overlapping_products
FROM top_ctr_model c JOIN top_products_model v USING (advertiser_id, product_id, date)
GROUP BY c.advertiser_id, c.date
