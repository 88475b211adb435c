-- Type values other than exactly click or impression.
SELECT type, count(*) AS rows FROM ads_views
WHERE type IS NULL OR type NOT IN ('click', 'impression')
GROUP BY type
