-- Top 20 most viewed products per active advertiser over the 7 days ending on the latest day.
WITH bounds AS (SELECT (SELECT max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) FROM product_views) AS as_of),
rows AS (
    SELECT advertiser_id, product_id, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day FROM product_views
    WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL
), counts AS (
    SELECT advertiser_id, product_id, count(*) AS views FROM rows, bounds
    WHERE day BETWEEN as_of - 6 AND as_of GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY advertiser_id ORDER BY views DESC, product_id) AS INTEGER) AS rank
    FROM counts
)
SELECT advertiser_id, product_id, views, rank FROM ranked WHERE rank <= 20
