-- Per advertiser and day: rows of each model, shared products and their share.
WITH c AS (SELECT advertiser_id, date, count(*) AS n FROM top_ctr_model GROUP BY ALL),
v AS (SELECT advertiser_id, date, count(*) AS n FROM top_products_model GROUP BY ALL),
s AS (
    SELECT advertiser_id, date, count(*) AS n
    FROM top_ctr_model JOIN top_products_model USING (advertiser_id, product_id, date) GROUP BY ALL
), d AS (
    SELECT advertiser_id, date, count(DISTINCT product_id) AS n FROM (
        SELECT advertiser_id, product_id, date FROM top_ctr_model
        UNION ALL SELECT advertiser_id, product_id, date FROM top_products_model
    ) GROUP BY ALL
)
SELECT advertiser_id, date, coalesce(c.n, 0) AS ctr_products, coalesce(v.n, 0) AS view_products,
       coalesce(s.n, 0) AS shared, coalesce(s.n, 0) / d.n AS agreement
FROM d LEFT JOIN c USING (advertiser_id, date) LEFT JOIN v USING (advertiser_id, date)
LEFT JOIN s USING (advertiser_id, date)
