-- Null counts per column and repeated keys of both stored tables.
WITH c AS (
    SELECT count(*) FILTER (WHERE advertiser_id IS NULL) AS a, count(*) FILTER (WHERE product_id IS NULL) AS p,
           count(*) FILTER (WHERE date IS NULL) AS d, count(*) FILTER (WHERE ctr IS NULL) AS m
    FROM top_ctr_model
), cd AS (
    SELECT count(*) AS k FROM (SELECT 1 FROM top_ctr_model GROUP BY advertiser_id, product_id, date HAVING count(*) > 1)
), v AS (
    SELECT count(*) FILTER (WHERE advertiser_id IS NULL) AS a, count(*) FILTER (WHERE product_id IS NULL) AS p,
           count(*) FILTER (WHERE date IS NULL) AS d, count(*) FILTER (WHERE views IS NULL) AS m
    FROM top_products_model
), vd AS (
    SELECT count(*) AS k FROM (SELECT 1 FROM top_products_model GROUP BY advertiser_id, product_id, date HAVING count(*) > 1)
)
SELECT 'top_ctr_model' AS target_table, 'null_advertiser_id' AS "check", a AS violations FROM c
UNION ALL SELECT 'top_ctr_model', 'null_product_id', p FROM c
UNION ALL SELECT 'top_ctr_model', 'null_date', d FROM c
UNION ALL SELECT 'top_ctr_model', 'null_ctr', m FROM c
UNION ALL SELECT 'top_ctr_model', 'duplicate_key', k FROM cd
UNION ALL SELECT 'top_products_model', 'null_advertiser_id', a FROM v
UNION ALL SELECT 'top_products_model', 'null_product_id', p FROM v
UNION ALL SELECT 'top_products_model', 'null_date', d FROM v
UNION ALL SELECT 'top_products_model', 'null_views', m FROM v
UNION ALL SELECT 'top_products_model', 'duplicate_key', k FROM vd
