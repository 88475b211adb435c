-- Rows and share of each advertiser id per log; null is one group.
WITH logs AS (
    SELECT 'ads_views' AS source, advertiser_id FROM ads_views
    UNION ALL SELECT 'product_views', advertiser_id FROM product_views
), per_id AS (
    SELECT source, advertiser_id, count(*) AS rows FROM logs GROUP BY ALL
)
SELECT source, advertiser_id, rows, rows / sum(rows) OVER (PARTITION BY source) AS share,
       coalesce(advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL), false) AS listed
FROM per_id
