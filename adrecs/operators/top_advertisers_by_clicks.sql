-- Ten active advertisers with most clicks over the 7 days ending on the latest day.
WITH bounds AS (SELECT (SELECT max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) FROM ads_views) AS as_of),
rows AS (
    SELECT advertiser_id, type, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day FROM ads_views
    WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL
), counts AS (
    SELECT advertiser_id, count(*) FILTER (WHERE type = 'click') AS clicks,
           count(*) FILTER (WHERE type = 'impression') AS impressions
    FROM rows, bounds WHERE day BETWEEN as_of - 6 AND as_of GROUP BY ALL
)
SELECT advertiser_id, clicks, impressions FROM counts WHERE clicks > 0
ORDER BY clicks DESC, advertiser_id LIMIT 10
