-- The raw orders with a flag for every defect, and the names of their defects.
-- uses: value_defects
SELECT *, concat_ws(',',
    if(missing_id, 'missing_id', NULL), if(repeated_id, 'repeated_id', NULL),
    if(unknown_customer, 'unknown_customer', NULL), if(bad_date, 'bad_date', NULL), if(bad_amount, 'bad_amount', NULL),
    if(missing_currency, 'missing_currency', NULL), if(missing_rate, 'missing_rate', NULL)) AS reasons
FROM (
    SELECT *, order_id IS NULL AS missing_id,
        count(order_id) OVER (PARTITION BY order_id) > 1 AS repeated_id,
        customer_id IN (SELECT customer_id FROM raw_customers) IS NOT TRUE AS unknown_customer
    FROM value_defects WHERE NOT from_feed
)
