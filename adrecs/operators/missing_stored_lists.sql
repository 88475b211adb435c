-- Advertiser-days with ranking candidates in the logs but no stored list, per model.
WITH ad AS (
    SELECT advertiser_id, product_id, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day FROM ads_views
    WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL AND type = 'click'
), pv AS (
    SELECT advertiser_id, product_id, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day FROM product_views
    WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL
), expected AS (
    SELECT 'TopCTR' AS model, advertiser_id, day AS date, count(DISTINCT product_id) AS candidates
    FROM ad WHERE day IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'TopProduct', advertiser_id, day, count(DISTINCT product_id) FROM pv WHERE day IS NOT NULL GROUP BY ALL
)
SELECT * FROM expected e
WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT 'TopCTR' AS model, advertiser_id, date FROM top_ctr_model
                   UNION ALL SELECT 'TopProduct', advertiser_id, date FROM top_products_model) s
    WHERE s.model = e.model AND s.advertiser_id = e.advertiser_id AND s.date = e.date
)
