-- Per listed advertiser: products viewed, ever recommended, and both.
WITH viewed AS (
    SELECT DISTINCT advertiser_id, product_id FROM product_views
    WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL AND (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) IS NOT NULL
), rec AS (
    SELECT advertiser_id, product_id FROM top_ctr_model UNION SELECT advertiser_id, product_id FROM top_products_model
), ids AS (
    SELECT advertiser_id FROM viewed UNION SELECT advertiser_id FROM rec
)
SELECT i.advertiser_id,
       (SELECT count(*) FROM viewed v WHERE v.advertiser_id = i.advertiser_id) AS viewed,
       (SELECT count(*) FROM rec r WHERE r.advertiser_id = i.advertiser_id) AS recommended,
       (SELECT count(*) FROM viewed v JOIN rec r USING (advertiser_id, product_id) WHERE v.advertiser_id = i.advertiser_id) AS both
FROM ids i WHERE i.advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)
