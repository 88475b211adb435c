-- Advertiser-days whose cut at 20 falls inside a tie, per model.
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
cand AS (
    SELECT 'TopCTR' AS model, * FROM ctr_cand UNION ALL SELECT 'TopProduct', * FROM view_cand
), cut AS (
    SELECT model, advertiser_id, date,
           max(metric) FILTER (WHERE rank = 20) AS m20, max(metric) FILTER (WHERE rank = 21) AS m21
    FROM cand GROUP BY ALL
)
SELECT c.model, c.advertiser_id, c.date, cut.m20 AS metric, count(*) AS tied,
       count(*) FILTER (WHERE c.rank <= 20) AS kept
FROM cand c JOIN cut USING (model, advertiser_id, date)
WHERE cut.m21 IS NOT NULL AND cut.m20 = cut.m21 AND c.metric = cut.m20
GROUP BY c.model, c.advertiser_id, c.date, cut.m20
