-- Rows per advertiser id that no listed id equals (null included).
WITH logs AS (
    SELECT 'ads_views' AS source, advertiser_id FROM ads_views
    UNION ALL SELECT 'product_views', advertiser_id FROM product_views
)
SELECT source, advertiser_id, count(*) AS rows FROM logs
WHERE advertiser_id IS NULL OR advertiser_id NOT IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)
GROUP BY ALL
