-- Clicks and impressions per advertiser, product and day over all ad rows.
WITH rows AS (
    SELECT advertiser_id, product_id, type,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?')
                     AND substr(date, 1, 4) <> '0000'
                THEN try_cast(substr(date, 1, 10) AS DATE) END AS day
    FROM ads_views
    WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL AND type IN ('click', 'impression')
)
SELECT advertiser_id, product_id, day AS date,
       count(*) FILTER (WHERE type = 'click') AS clicks,
       count(*) FILTER (WHERE type = 'impression') AS impressions
FROM rows WHERE day IS NOT NULL GROUP BY advertiser_id, product_id, day
