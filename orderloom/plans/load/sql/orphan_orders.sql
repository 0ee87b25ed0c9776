-- uses: valid_amounts
SELECT order_id, customer_id
FROM valid_amounts o ANTI JOIN raw_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
