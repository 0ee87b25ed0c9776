SELECT customer_id, format('[{}]', full_name) AS full_name_raw FROM raw_customers
WHERE regexp_matches(full_name, '^ | $') IS NOT FALSE
