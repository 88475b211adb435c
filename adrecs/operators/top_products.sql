-- Staged TopProduct list: views per active advertiser, product and day; top 20.
WITH listed AS (
    SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL
),
rows AS (
    SELECT v.advertiser_id, v.product_id,
           CASE WHEN regexp_full_match(v.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?')
                     AND substr(v.date, 1, 4) <> '0000'
                THEN try_cast(substr(v.date, 1, 10) AS DATE) END AS day
    FROM product_views v
    WHERE v.advertiser_id IN (SELECT advertiser_id FROM listed) AND v.product_id IS NOT NULL
),
counts AS (
    SELECT advertiser_id, product_id, day AS date, count(*) AS views
    FROM rows WHERE day IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY advertiser_id, date ORDER BY views DESC, product_id ASC) AS INTEGER) AS rank
    FROM counts
)
SELECT advertiser_id, product_id, date, views, rank FROM ranked WHERE rank <= 20
