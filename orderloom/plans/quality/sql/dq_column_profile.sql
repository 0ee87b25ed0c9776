WITH missing AS (
    SELECT 'customers' AS view_name, 'raw_customers' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM raw_customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'orders', 'raw_orders', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM raw_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'exchange_rates', 'raw_rates', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM raw_rates) ON COLUMNS(*))
)
SELECT view_name, column_name, (ordinal_position - 1)::BIGINT AS position,
    replace(lower(data_type), 'varchar', 'string') AS data_type,
    CASE column_name
        WHEN 'total_amount' THEN (SELECT count(*) FROM raw_orders WHERE coalesce(isnan(total_amount), true))
        WHEN 'rate_to_usd' THEN (SELECT count(*) FROM raw_rates WHERE coalesce(isnan(rate_to_usd), true))
        ELSE value END AS null_count
FROM missing m JOIN information_schema.columns c ON c.table_name = m.table_name AND c.column_name = m.name
