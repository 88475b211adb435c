-- Per model, how a daily refresh would change the stored table: keys inserted,
-- updated, unchanged, stale rows kept on re-ranked days, rows untouched.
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
),
fresh AS (
    SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM new_ctr
    UNION ALL SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM new_views
), stored AS (
    SELECT 'TopCTR' AS model, advertiser_id, product_id, date, ctr AS metric FROM top_ctr_model
    UNION ALL SELECT 'TopProduct', advertiser_id, product_id, date, CAST(views AS DOUBLE) FROM top_products_model
), joined AS (
    SELECT coalesce(f.model, s.model) AS model, coalesce(f.date, s.date) AS date, advertiser_id,
           f.metric AS new, s.metric AS old, f.model IS NOT NULL AS is_new
    FROM fresh f FULL OUTER JOIN stored s USING (model, advertiser_id, product_id, date)
), days AS (SELECT DISTINCT model, advertiser_id, date FROM fresh)
SELECT j.model,
       count(*) FILTER (WHERE is_new AND old IS NULL) AS inserted,
       count(*) FILTER (WHERE is_new AND old IS NOT NULL AND new <> old) AS updated,
       count(*) FILTER (WHERE is_new AND old IS NOT NULL AND new = old) AS unchanged,
       count(*) FILTER (WHERE NOT is_new AND d.date IS NOT NULL) AS kept,
       count(*) FILTER (WHERE NOT is_new AND d.date IS NULL) AS untouched,
       count(*) AS rows_after
FROM joined j LEFT JOIN days d ON d.model = j.model AND d.advertiser_id = j.advertiser_id AND d.date = j.date
GROUP BY j.model
