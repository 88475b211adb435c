-- Per log: counts of each defect class.
WITH logs AS (
    SELECT 'ads_views' AS source, advertiser_id, product_id, type, date, received_at FROM ads_views
    UNION ALL
    SELECT 'product_views', advertiser_id, product_id, NULL, date, received_at FROM product_views
), flagged AS (
    SELECT *, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day FROM logs
), defects AS (
    SELECT source, count(*) AS rows,
           count(*) FILTER (WHERE advertiser_id IS NULL) AS null_advertiser,
           count(*) FILTER (WHERE product_id IS NULL) AS null_product,
           count(*) FILTER (WHERE day IS NULL) AS bad_date,
           count(*) FILTER (WHERE day IS NOT NULL AND length(date) > 10) AS timed_date,
           CASE WHEN source = 'ads_views'
                THEN count(*) FILTER (WHERE type IS NULL OR type NOT IN ('click', 'impression')) END AS unknown_type,
           count(*) FILTER (WHERE advertiser_id IS NOT NULL AND advertiser_id NOT IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)) AS unlisted
    FROM flagged GROUP BY source
), distinct_rows AS (
    SELECT source, count(*) AS n FROM (SELECT DISTINCT * FROM logs) GROUP BY source
)
SELECT d.source, rows, null_advertiser, null_product, bad_date, timed_date, unknown_type, unlisted,
       rows - n AS repeated
FROM defects d JOIN distinct_rows USING (source)
