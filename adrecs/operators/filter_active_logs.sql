-- Active rows of both logs, tagged by source, raw values unchanged.
SELECT 'ads_views' AS source, advertiser_id, product_id, type, date, received_at
FROM ads_views WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)
UNION ALL
SELECT 'product_views', advertiser_id, product_id, NULL, date, received_at
FROM product_views WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)
