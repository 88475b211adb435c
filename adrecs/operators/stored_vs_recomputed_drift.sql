-- Stored values that differ from a recomputation over all log rows (no cut, no active filter).
WITH ad AS (
    SELECT advertiser_id, product_id, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day, type FROM ads_views
    WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL
), ctr_now AS (
    SELECT advertiser_id, product_id, day AS date,
           coalesce(count(*) FILTER (WHERE type = 'click') / nullif(count(*) FILTER (WHERE type = 'impression'), 0), 0.0) AS r
    FROM ad WHERE day IS NOT NULL GROUP BY ALL HAVING count(*) FILTER (WHERE type = 'click') > 0
), vw AS (
    SELECT advertiser_id, product_id, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day FROM product_views
    WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL
), views_now AS (
    SELECT advertiser_id, product_id, day AS date, CAST(count(*) AS DOUBLE) AS r FROM vw WHERE day IS NOT NULL GROUP BY ALL
)
SELECT 'TopCTR' AS model, s.advertiser_id, s.product_id, s.date, s.ctr AS stored, n.r AS recomputed
FROM top_ctr_model s LEFT JOIN ctr_now n USING (advertiser_id, product_id, date)
WHERE n.r IS NULL OR abs(s.ctr - n.r) > 1e-9 * greatest(abs(s.ctr), abs(n.r))
UNION ALL
SELECT 'TopProduct', s.advertiser_id, s.product_id, s.date, CAST(s.views AS DOUBLE), n.r
FROM top_products_model s LEFT JOIN views_now n USING (advertiser_id, product_id, date)
WHERE n.r IS NULL OR CAST(s.views AS DOUBLE) <> n.r
