-- Active advertiser-days with rows landed after midnight of the latest traffic day.
WITH since AS (
    SELECT timezone('UTC', CAST((SELECT max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) FROM ads_views) AS TIMESTAMP)) AS t
), logs AS (
    SELECT advertiser_id, product_id, date, received_at FROM ads_views
    UNION ALL SELECT advertiser_id, product_id, date, received_at FROM product_views
), rows AS (
    SELECT advertiser_id, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?') AND substr(date, 1, 4) <> '0000' THEN try_cast(substr(date, 1, 10) AS DATE) END) AS day FROM logs
    WHERE received_at > (SELECT t FROM since)
      AND advertiser_id IN (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AND product_id IS NOT NULL
)
SELECT advertiser_id, day AS date, count(*) AS new_rows FROM rows WHERE day IS NOT NULL GROUP BY ALL
