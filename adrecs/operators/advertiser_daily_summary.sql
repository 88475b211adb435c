-- Per active advertiser and day: impressions, clicks, views, ctr.
WITH ads AS (
    SELECT advertiser_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END AS day, type FROM ads_views
    WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL AND type IN ('click', 'impression')
), views AS (
    SELECT advertiser_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END AS day FROM product_views
    WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL
), a AS (
    SELECT advertiser_id, day, count(*) FILTER (WHERE type = 'impression') AS impressions,
           count(*) FILTER (WHERE type = 'click') AS clicks
    FROM ads WHERE day IS NOT NULL GROUP BY ALL
), v AS (
    SELECT advertiser_id, day, count(*) AS views FROM views WHERE day IS NOT NULL GROUP BY ALL
)
SELECT advertiser_id, day AS date, coalesce(a.impressions, 0) AS impressions, coalesce(a.clicks, 0) AS clicks,
       coalesce(v.views, 0) AS views,
       CASE WHEN coalesce(a.impressions, 0) = 0 THEN NULL ELSE a.clicks / a.impressions END AS ctr
FROM a FULL OUTER JOIN v USING (advertiser_id, day)
