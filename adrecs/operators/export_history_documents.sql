-- One JSON history document per advertiser.
WITH rows AS (
    SELECT * FROM (SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
    UNION ALL
    SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM top_products_model) WHERE date >= (SELECT max(date) - 3 FROM (SELECT date FROM top_ctr_model UNION ALL SELECT date FROM top_products_model)) - 7
), lists AS (
    SELECT advertiser_id, date, model, list(product_id ORDER BY metric DESC, product_id) AS products
    FROM rows GROUP BY ALL
), by_day AS (
    SELECT advertiser_id, date, map_from_entries(list({'k': model, 'v': products} ORDER BY model)) AS models
    FROM lists GROUP BY ALL
), nested AS (
    SELECT advertiser_id,
           map_from_entries(list({'k': strftime(date, '%Y-%m-%d'), 'v': models} ORDER BY date)) AS history
    FROM by_day GROUP BY advertiser_id
)
SELECT advertiser_id, CAST(json_object('advertiser', advertiser_id, 'history', history) AS VARCHAR) AS document
FROM nested
