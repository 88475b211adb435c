-- top_ctr_model after upserting fresh TopCTR rows.
WITH ctr_rows AS (
    SELECT advertiser_id, product_id, type, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day FROM ads_views
    WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL 
), ctr_counts AS (
    SELECT advertiser_id, product_id, day AS date,
           count(*) FILTER (WHERE type = 'click') AS clicks,
           count(*) FILTER (WHERE type = 'impression') AS impressions
    FROM ctr_rows WHERE day IS NOT NULL GROUP BY ALL
), new_ctr AS (
    SELECT advertiser_id, product_id, date, ctr FROM (
        SELECT *, coalesce(clicks / nullif(impressions, 0), 0.0) AS ctr,
               row_number() OVER (PARTITION BY advertiser_id, date
                                  ORDER BY coalesce(clicks / nullif(impressions, 0), 0.0) DESC, product_id) AS rank
        FROM ctr_counts WHERE clicks > 0
    ) WHERE rank <= 20
), view_rows AS (
    SELECT advertiser_id, product_id, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day FROM product_views
    WHERE advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL 
), new_views AS (
    SELECT advertiser_id, product_id, date, CAST(views AS INTEGER) AS views FROM (
        SELECT advertiser_id, product_id, day AS date, count(*) AS views,
               row_number() OVER (PARTITION BY advertiser_id, day ORDER BY count(*) DESC, product_id) AS rank
        FROM view_rows WHERE day IS NOT NULL GROUP BY advertiser_id, product_id, day
    ) WHERE rank <= 20
)
SELECT * FROM top_ctr_model s
WHERE NOT EXISTS (SELECT 1 FROM new_ctr n WHERE n.advertiser_id = s.advertiser_id
                  AND n.product_id = s.product_id AND n.date = s.date)
UNION ALL SELECT advertiser_id, product_id, ctr, date FROM new_ctr
