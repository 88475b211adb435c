-- TopCTR candidates without any impression that day.
WITH listed AS (
    SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL
),
rows AS (
    SELECT a.advertiser_id, a.product_id, a.type,
           CASE WHEN regexp_full_match(a.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?')
                     AND substr(a.date, 1, 4) <> '0000'
                THEN try_cast(substr(a.date, 1, 10) AS DATE) END AS day
    FROM ads_views a
    WHERE a.advertiser_id IN (SELECT advertiser_id FROM listed)
      AND a.advertiser_id IS NOT NULL AND a.product_id IS NOT NULL
),
clicks AS (
    SELECT advertiser_id, product_id, day, count(*) AS clicks
    FROM rows WHERE type = 'click' AND day IS NOT NULL GROUP BY ALL
),
impressions AS (
    SELECT advertiser_id, product_id, day, count(*) AS impressions
    FROM rows WHERE type = 'impression' AND day IS NOT NULL GROUP BY ALL
),
candidates AS (
    SELECT c.advertiser_id, c.product_id, c.day AS date, c.clicks, i.impressions,
           coalesce(c.clicks / i.impressions, 0.0) AS ctr
    FROM clicks c LEFT JOIN impressions i USING (advertiser_id, product_id, day)
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY advertiser_id, date ORDER BY ctr DESC, product_id ASC) AS INTEGER) AS rank
    FROM candidates
)
SELECT advertiser_id, product_id, date, clicks FROM ranked WHERE impressions IS NULL
