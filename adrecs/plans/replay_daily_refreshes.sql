-- Stored tables after nightly full refreshes on the seven days ending on the latest
-- traffic day, each ranking the rows landed before the next midnight UTC.
WITH runs AS (
    SELECT r, timezone('UTC', CAST((SELECT max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) FROM ads_views) + CAST(r - 5 AS INTEGER) AS TIMESTAMP)) AS cutoff FROM range(7) t(r)
), ad AS (
    SELECT advertiser_id, product_id, type, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day, received_at FROM ads_views
    WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL
), ad_counts AS (
    SELECT r, advertiser_id, product_id, day AS date,
           count(*) FILTER (WHERE type = 'click') AS clicks,
           count(*) FILTER (WHERE type = 'impression') AS impressions
    FROM ad JOIN runs ON ad.received_at < runs.cutoff
    WHERE day IS NOT NULL GROUP BY ALL
), ctr_ranked AS (
    SELECT r, advertiser_id, product_id, date, coalesce(clicks / nullif(impressions, 0), 0.0) AS ctr,
           row_number() OVER (PARTITION BY r, advertiser_id, date
                              ORDER BY coalesce(clicks / nullif(impressions, 0), 0.0) DESC, product_id) AS rank
    FROM ad_counts WHERE clicks > 0
), new_ctr AS (
    SELECT advertiser_id, product_id, date, arg_max(ctr, r) AS ctr
    FROM ctr_ranked WHERE rank <= 20 GROUP BY ALL
), pv AS (
    SELECT advertiser_id, product_id, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day, received_at FROM product_views
    WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL
), view_ranked AS (
    SELECT r, advertiser_id, product_id, day AS date, count(*) AS views,
           row_number() OVER (PARTITION BY r, advertiser_id, day ORDER BY count(*) DESC, product_id) AS rank
    FROM pv JOIN runs ON pv.received_at < runs.cutoff
    WHERE day IS NOT NULL GROUP BY r, advertiser_id, product_id, day
), new_views AS (
    SELECT advertiser_id, product_id, date, CAST(arg_max(views, r) AS INTEGER) AS views
    FROM view_ranked WHERE rank <= 20 GROUP BY ALL
)
SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr, CAST(NULL AS INTEGER) AS views
FROM (
    SELECT * FROM top_ctr_model s
    WHERE NOT EXISTS (SELECT 1 FROM new_ctr n WHERE n.advertiser_id = s.advertiser_id
                      AND n.product_id = s.product_id AND n.date = s.date)
    UNION ALL SELECT advertiser_id, product_id, ctr, date FROM new_ctr
)
UNION ALL
SELECT 'TopProduct', advertiser_id, product_id, date, CAST(NULL AS DOUBLE), views
FROM (
    SELECT * FROM top_products_model s
    WHERE NOT EXISTS (SELECT 1 FROM new_views n WHERE n.advertiser_id = s.advertiser_id
                      AND n.product_id = s.product_id AND n.date = s.date)
    UNION ALL SELECT advertiser_id, product_id, views, date FROM new_views
)
