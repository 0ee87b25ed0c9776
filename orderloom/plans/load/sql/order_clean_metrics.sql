-- uses: parsed_orders
SELECT count(*) AS raw_rows, count(*) FILTER (is_valid) AS valid_orders, raw_rows - valid_orders AS removed_orders
FROM parsed_orders WHERE NOT from_feed
