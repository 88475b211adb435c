-- Rows and late rows per log and UTC landing hour.
WITH logs AS (
    SELECT 'ads_views' AS source, date, received_at FROM ads_views
    UNION ALL SELECT 'product_views', date, received_at FROM product_views
), flagged AS (
    SELECT source, date_trunc('hour', timezone('UTC', received_at)) AS window_start,
           (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day, CAST(timezone('UTC', received_at) AS DATE) AS landed
    FROM logs
)
SELECT source, window_start, count(*) AS rows,
       count(*) FILTER (WHERE day IS NOT NULL AND landed - day >= 2) AS late_rows
FROM flagged GROUP BY ALL
