-- Rows that conforming rejects, with the first reason that applies.
WITH logs AS (
    SELECT 'ads_views' AS source, advertiser_id, product_id, type, date, received_at FROM ads_views
    UNION ALL
    SELECT 'product_views', advertiser_id, product_id, NULL, date, received_at FROM product_views
), reasons AS (
    SELECT source,
           CASE WHEN advertiser_id IS NULL OR advertiser_id = '' THEN 'null_advertiser'
                WHEN product_id IS NULL OR product_id = '' THEN 'null_product'
                WHEN (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) IS NULL THEN 'bad_date' END AS reason,
           advertiser_id, product_id, type, date, received_at
    FROM logs
)
SELECT * FROM reasons WHERE reason IS NOT NULL
