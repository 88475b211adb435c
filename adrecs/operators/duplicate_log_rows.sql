-- Groups of identical rows with more than one copy.
WITH logs AS (
    SELECT 'ads_views' AS source, advertiser_id, product_id, type, date, received_at FROM ads_views
    UNION ALL
    SELECT 'product_views', advertiser_id, product_id, NULL, date, received_at FROM product_views
)
SELECT source, advertiser_id, product_id, type, date, received_at, count(*) AS copies
FROM logs GROUP BY ALL HAVING count(*) > 1
