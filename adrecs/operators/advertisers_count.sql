-- Distinct advertisers ever stored in either table.
SELECT count(DISTINCT advertiser_id) AS advertisers_count FROM (
    SELECT advertiser_id FROM top_ctr_model UNION SELECT advertiser_id FROM top_products_model
)
