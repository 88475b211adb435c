-- Listed ids without any row in either log.
SELECT advertiser_id FROM (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) l
WHERE NOT EXISTS (SELECT 1 FROM ads_views a WHERE a.advertiser_id = l.advertiser_id)
  AND NOT EXISTS (SELECT 1 FROM product_views v WHERE v.advertiser_id = l.advertiser_id)
