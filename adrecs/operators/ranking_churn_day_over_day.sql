-- Products entered, dropped and kept since the calendar day before.
WITH s AS (SELECT DISTINCT model, advertiser_id, product_id, date FROM (SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
    UNION ALL
    SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM top_products_model)),
days AS (SELECT DISTINCT model, advertiser_id, date FROM s)
SELECT d.model, d.advertiser_id, d.date,
       (SELECT count(*) FROM s t WHERE t.model = d.model AND t.advertiser_id = d.advertiser_id AND t.date = d.date
          AND NOT EXISTS (SELECT 1 FROM s y WHERE y.model = t.model AND y.advertiser_id = t.advertiser_id
                          AND y.product_id = t.product_id AND y.date = t.date - 1)) AS entered,
       (SELECT count(*) FROM s y WHERE y.model = d.model AND y.advertiser_id = d.advertiser_id AND y.date = d.date - 1
          AND NOT EXISTS (SELECT 1 FROM s t WHERE t.model = y.model AND t.advertiser_id = y.advertiser_id
                          AND t.product_id = y.product_id AND t.date = d.date)) AS dropped,
       (SELECT count(*) FROM s t WHERE t.model = d.model AND t.advertiser_id = d.advertiser_id AND t.date = d.date
          AND EXISTS (SELECT 1 FROM s y WHERE y.model = t.model AND y.advertiser_id = t.advertiser_id
                      AND y.product_id = t.product_id AND y.date = t.date - 1)) AS kept
FROM days d
