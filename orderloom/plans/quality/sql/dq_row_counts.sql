SELECT * FROM (VALUES
    ('customers', (SELECT count(*) FROM raw_customers)),
    ('orders', (SELECT count(*) FROM raw_orders)),
    ('exchange_rates', (SELECT count(*) FROM raw_rates))
) sizes(view_name, row_count)
