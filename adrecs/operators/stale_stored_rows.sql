-- Stored rows of re-ranked advertiser-days that a fresh ranking no longer holds.
WITH ctr_rows AS (
    SELECT advertiser_id, product_id, type, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day FROM ads_views
    WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL
), ctr_counts AS (
    SELECT advertiser_id, product_id, day AS date,
           count(*) FILTER (WHERE type = 'click') AS clicks,
           count(*) FILTER (WHERE type = 'impression') AS impressions
    FROM ctr_rows WHERE day IS NOT NULL GROUP BY ALL
), ctr_cand AS (
    SELECT advertiser_id, product_id, date, coalesce(clicks / nullif(impressions, 0), 0.0) AS metric,
           row_number() OVER (PARTITION BY advertiser_id, date
                              ORDER BY coalesce(clicks / nullif(impressions, 0), 0.0) DESC, product_id) AS rank
    FROM ctr_counts WHERE clicks > 0
), view_rows AS (
    SELECT advertiser_id, product_id, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day FROM product_views
    WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL
), view_cand AS (
    SELECT advertiser_id, product_id, day AS date, CAST(count(*) AS DOUBLE) AS metric,
           row_number() OVER (PARTITION BY advertiser_id, day ORDER BY count(*) DESC, product_id) AS rank
    FROM view_rows WHERE day IS NOT NULL GROUP BY advertiser_id, product_id, day
),
fresh AS (
    SELECT 'TopCTR' AS model, advertiser_id, product_id, date FROM ctr_cand WHERE rank <= 20
    UNION ALL
    SELECT 'TopProduct', advertiser_id, product_id, date FROM view_cand WHERE rank <= 20
), stored AS (
    SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
    UNION ALL
    SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM top_products_model
)
SELECT s.* FROM stored s
WHERE EXISTS (SELECT 1 FROM fresh f WHERE f.model = s.model AND f.advertiser_id = s.advertiser_id AND f.date = s.date)
  AND NOT EXISTS (SELECT 1 FROM fresh f WHERE f.model = s.model AND f.advertiser_id = s.advertiser_id
                  AND f.date = s.date AND f.product_id = s.product_id)
